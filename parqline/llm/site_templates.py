"""Extract the main text of web pages by removing each site's template.

The first pass hashes every page's subtrees, and Spark counts them per host and per layout. Recurring subtrees
form the host's template, which a second pass removes. Only hashes are shuffled for counting. Each page is joined
to just the template subtrees it contains, so a host may have any number of pages and layouts.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from parqline.functions.sql import aliased_columns, text
from parqline.llm.batches import as_strings, with_computed_columns
from parqline.llm.documents import unwrap_rows
from parqline.llm.html_tree import parse
from parqline.llm.page_text import main_text, subtrees
from parqline.operators.skew import lookup_join
from parqline.scratch import materialize, materialize_step

_AUTHORITY = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
_HOST_EXPR = f"lower(coalesce(regexp_extract(url, {text(_AUTHORITY)}, 1), '')) AS host"
# Hash collisions within a host are harmless: the pages just receive each other's template subtrees as well.
_PAGE_HASH_EXPR = "xxhash64(html) AS page"


@dataclass(frozen=True)
class RecurrenceThreshold:
    """The minimum number of `pages` and `share` of a page group that a subtree must appear on to be recurring.

    If `always` is set, a subtree on at least that many pages of a host is part of the template regardless of share.
    """

    pages: int
    share: float
    always: int | None = None

    def is_met(self) -> str:
        return f"(found_on >= {self.pages} AND found_on >= {self.share} * pages)"

    def is_met_by_count(self) -> str:
        return f"(frame_on >= {self.pages} OR {f'found_on >= {self.always}' if self.always else 'false'})"


_OUTSIDE_ARTICLE_THRESHOLD = RecurrenceThreshold(3, 0.5, always=50)
_IN_ARTICLE_THRESHOLD = RecurrenceThreshold(5, 0.8)


def learn_templates(
    pages: DataFrame,
    outside_article: RecurrenceThreshold = _OUTSIDE_ARTICLE_THRESHOLD,
    in_article: RecurrenceThreshold = _IN_ARTICLE_THRESHOLD,
) -> DataFrame:
    """Return one `(host, digest)` row for each subtree in each host's template.

    A frame (a container separate from the body text) only needs to appear on a few pages, regardless of host
    size. Any other subtree may be a quotation, so it must also reach a minimum share of its host's or layout's
    pages, or else a high absolute count. Pages share a layout if they have the same recurring frames.

    `pages` must have `url` and `html` columns. The threshold is higher inside content marked up as the article,
    because articles quote one another. Pages are deduplicated by main text, so an article served under many
    URLs is not mistaken for part of the template. Pages whose `url` is null or has no host are ignored.
    """
    return materialize_step(
        pages.sparkSession,
        "templates",
        lambda: _find_recurring_subtrees(
            _extract_page_features(pages), outside_article, in_article
        ),
    )


def extract_text(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Add a `text` column with the article in `html`. If `templates` is omitted, learn them from `pages`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. The text is empty if no content remains or `html` is null. A page without a host
    has no template, so only its markup is used. Every row gets its text, including duplicate rows.
    """

    def match_templates() -> DataFrame:
        page_features = _extract_page_features(pages)
        host_templates = (
            materialize(
                _find_recurring_subtrees(
                    page_features, _OUTSIDE_ARTICLE_THRESHOLD, _IN_ARTICLE_THRESHOLD
                ),
                "templates",
            )
            if templates is None
            else templates
        )
        # Boilerplate (`is_furniture`) is removed whether or not it recurs, so exclude it from the join.
        digests = page_features.selectExpr("host", "page", "inline(subtrees)").filter(
            "NOT is_furniture"
        )
        matched_digests = lookup_join(
            digests.select("host", "page", "digest"),
            host_templates,
            ["host", "digest"],
            "left_semi",
        )
        return matched_digests.groupBy("host", "page").agg(
            *aliased_columns(template="collect_set(digest)")
        )

    def extract_batch(html_docs: pa.Array, digests: pa.Array) -> list[list[str]]:
        template_digests = (
            set(template.values.to_numpy().tolist()) if template.is_valid else ()
            for template in digests
        )
        return [
            list(map(main_text, map(parse, as_strings(html_docs)), template_digests))
        ]

    matches = materialize_step(pages.sparkSession, "matches", match_templates)
    keyed_pages = pages.selectExpr("struct(*) AS row", _HOST_EXPR, _PAGE_HASH_EXPR)
    joined = lookup_join(
        keyed_pages, matches, ["host", "page"], "left", spread_by="row.url"
    )
    # Pass the template in the output column, `text`, as it is the only column that is safe to overwrite.
    return with_computed_columns(
        unwrap_rows(joined, text="template"),
        ["html", "text"],
        "text string",
        extract_batch,
    )


def _extract_page_features(pages: DataFrame) -> DataFrame:
    """Return each distinct `page` per `host`, with its `subtrees` and the hash of its main text as `article`."""

    def compute_features(html_docs: pa.Array) -> list[tuple]:
        trees = map(parse, as_strings(html_docs))
        return list(
            zip(
                *(
                    (xxh64_intdigest(main_text(tree).encode()) >> 1, subtrees(tree))
                    for tree in trees
                )
            )
        )

    flags = (
        "in_article:boolean,is_frame:boolean,is_headline:boolean,is_furniture:boolean"
    )
    fields = f"article bigint, html array<struct<digest:bigint,{flags}>>"
    page_features = with_computed_columns(
        pages.selectExpr(_HOST_EXPR, _PAGE_HASH_EXPR, "html").filter("host != ''"),
        ["html"],
        fields,
        compute_features,
    )
    return materialize(
        page_features.withColumnRenamed("html", "subtrees").distinct(), "pages"
    )


def _find_recurring_subtrees(
    page_features: DataFrame,
    outside_article: RecurrenceThreshold,
    in_article: RecurrenceThreshold,
) -> DataFrame:
    """Return the `host` and `digest` of subtrees that meet the threshold by count, host share or layout share."""
    share_condition = (
        f"if(in_article, {in_article.is_met()}, {outside_article.is_met()})"
    )
    count_condition = f"if(in_article, {in_article.is_met_by_count()}, {outside_article.is_met_by_count()})"

    articles = materialize(
        page_features.groupBy("host", "article").agg(
            *aliased_columns(subtrees="min(subtrees)")
        ),
        "subtrees",
    )
    counts = articles.selectExpr("host", "inline(subtrees)").groupBy("host", "digest")
    counts = counts.agg(
        *aliased_columns(
            found_on="count(1)",
            frame_on="count_if(is_frame)",
            in_article="bool_or(in_article)",
        )
    )
    counts = counts.filter(
        f"found_on >= {min(outside_article.pages, in_article.pages)}"
    )
    host_sizes = articles.groupBy("host").agg(*aliased_columns(pages="count(1)"))
    recurring = materialize(
        lookup_join(counts, host_sizes, ["host"], probe=articles), "recurring"
    )

    layout_frequencies = _compute_layout_frequencies(
        articles, recurring.filter(f"frame_on > 0 AND {count_condition}"), recurring
    )
    layout_frequencies = layout_frequencies.filter(
        f"pages >= if(in_article, {in_article.pages}, {outside_article.pages})"
    )
    # A popular quotation can meet the threshold in some small layouts by chance, so take a page-weighted majority vote.
    votes = layout_frequencies.groupBy("host", "digest").agg(
        *aliased_columns(lead=f"sum(if({share_condition}, found_on, -found_on))")
    )
    recurring_in_host = recurring.filter(f"{count_condition} OR {share_condition}")
    return (
        recurring_in_host.select("host", "digest")
        .union(votes.filter("lead >= 0").drop("lead"))
        .distinct()
    )


def _compute_layout_frequencies(
    articles: DataFrame, frames: DataFrame, recurring: DataFrame
) -> DataFrame:
    """Count, per layout, the pages containing each recurring subtree (`found_on`) and the total (`pages`).

    Pages are deduplicated by headline, because revisions of one story could form a layout of their own.
    """
    digests = articles.selectExpr(
        "host", "article", "explode(subtrees.digest) AS digest"
    )
    frame_digests = lookup_join(
        digests, frames.select("host", "digest"), ["host", "digest"], "left_semi"
    )
    layouts = frame_digests.groupBy("host", "article").agg(
        *aliased_columns(layout="bit_xor(digest)")
    )
    articles_with_layout = articles.join(
        layouts, ["host", "article"], "left"
    ).selectExpr(
        "host",
        "coalesce(layout, 0) AS layout",
        "coalesce(get(filter(subtrees, subtree -> subtree.is_headline), 0).digest, article) AS story",
        "subtrees.digest AS digests",
    )
    stories = materialize(
        articles_with_layout.groupBy("host", "layout", "story").agg(
            *aliased_columns(digests="min(digests)")
        ),
        "stories",
    )

    digests = stories.selectExpr(
        "host", "layout", "story", "explode(digests) AS digest"
    )
    matched_digests = lookup_join(
        digests, recurring.select("host", "digest", "in_article"), ["host", "digest"]
    )
    counts = matched_digests.groupBy("host", "layout", "digest", "in_article").agg(
        *aliased_columns(found_on="count(1)")
    )
    layout_sizes = stories.groupBy("host", "layout").agg(
        *aliased_columns(pages="count(1)")
    )
    return lookup_join(counts, layout_sizes, ["host", "layout"], probe=stories)
