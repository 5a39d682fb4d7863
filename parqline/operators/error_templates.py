"""Mine recurring error templates from raw error messages.

No error patterns are hard-coded. The only assumption is that a word containing a digit is a
variable. Everything else is inferred from word frequencies:

* A word that starts several lines of the same message, such as `at`, marks stack frames. Frames
  describe a failure's location rather than its type, so they are excluded from templates.
* A template's constant words all occur at least as often as the template itself. A word much rarer
  than the others in its message is therefore also treated as a variable.

Masked messages are first deduplicated into distinct forms, and all counts are computed on those.
"""

from pyspark.sql import DataFrame

from parqline.functions.sql import aliased_columns
from parqline.model import IS_FAILED
from parqline.operators.job_state import deduplicate_events
from parqline.operators.skew import lookup_join
from parqline.scratch import materialize

WILDCARD = "<*>"
NO_MESSAGE = "(no message)"

_STACK_FRAME_LINE_THRESHOLD = 1.5


def assign_templates(events: DataFrame, min_support_ratio: float = 0.5) -> DataFrame:
    """Return one row per failure, with its `template_id`, `template` and `template_failures` count.

    A word is masked if its support (the number of failures containing it) is below
    `min_support_ratio` times the median support of the words in its message.
    """
    masked_expr = rf"regexp_replace(coalesce(error_message, ''), r'(?<!\S)[^\s\d]*+\d\S*+', '{WILDCARD}')"
    messages = deduplicate_events(events.filter(IS_FAILED), f"{masked_expr} AS form")
    failures = materialize(messages.selectExpr("*", "md5(form) AS form_id"), "failures")
    forms = failures.groupBy("form_id", "form").agg(
        *aliased_columns(failures="count(1)")
    )
    templates = _canonicalize_templates(
        _mask_rare_words(
            materialize(_strip_stack_frames(forms), "forms"), min_support_ratio
        )
    )
    return lookup_join(failures.drop("form"), templates, ["form_id"]).drop("form_id")


def _strip_stack_frames(forms: DataFrame) -> DataFrame:
    """Tokenize each form into `words`, dropping stack frame lines. The first line is always kept."""
    tokenize_expr = (
        r"transform(split(form, '\n'), line -> regexp_extract_all(line, r'\S+', 0))"
    )
    tokenized = forms.selectExpr(
        "form_id",
        "failures",
        f"filter({tokenize_expr}, line -> size(line) > 0) AS lines",
    )
    prefix_counts = (
        tokenized.selectExpr(
            "form_id",
            "failures",
            "explode(transform(lines, line -> line[0])) AS opener",
        )
        .groupBy("form_id", "failures", "opener")
        .count()
    )
    frame_prefixes = (
        prefix_counts.groupBy("opener")
        .agg(
            *aliased_columns(lines_per_message="sum(count * failures) / sum(failures)")
        )
        .filter(f"lines_per_message >= {_STACK_FRAME_LINE_THRESHOLD}")
    )
    prefixes_by_form = (
        lookup_join(prefix_counts, frame_prefixes, ["opener"])
        .groupBy("form_id")
        .agg(*aliased_columns(frames="collect_set(opener)"))
    )
    message_lines = "filter(lines, (line, place) -> place = 0 OR array_contains(frames, line[0]) IS NOT TRUE)"
    return tokenized.join(prefixes_by_form, "form_id", "left").selectExpr(
        "form_id", "failures", f"flatten({message_lines}) AS words"
    )


def _mask_rare_words(forms: DataFrame, min_support_ratio: float) -> DataFrame:
    """Build each form's `template` by masking rare words. Word counts ignore case and punctuation."""
    stem_expr = r"lower(regexp_replace(word, r'[^\p{L}\p{M}]', ''))"
    exploded = forms.selectExpr(
        "form_id", "failures", "posexplode_outer(words) AS (place, word)"
    )
    words = exploded.selectExpr("*", f"{stem_expr} AS stem")
    distinct_form_stems = (
        words.filter("stem != ''").select("form_id", "failures", "stem").distinct()
    )
    vocabulary = distinct_form_stems.groupBy("stem").agg(
        *aliased_columns(support="sum(failures)")
    )
    sorted_words_expr = "sort_array(collect_list(struct(place, word, support)))"
    with_support = (
        lookup_join(words, vocabulary, ["stem"], "left")
        .groupBy("form_id", "failures")
        .agg(
            *aliased_columns(
                words=sorted_words_expr, typical="percentile_approx(support, 0.5)"
            )
        )
    )
    masked_expr = f"array_join(transform(words, it -> if(it.support < {min_support_ratio} * typical, '{WILDCARD}', it.word)), ' ')"
    collapsed_expr = rf"regexp_replace({masked_expr}, r'\Q{WILDCARD}\E(?:[^\p{{L}}<]*+\Q{WILDCARD}\E)++', '{WILDCARD}')"
    return with_support.selectExpr(
        "form_id",
        "failures",
        f"coalesce(nullif({collapsed_expr}, ''), '{NO_MESSAGE}') AS template",
    )


def _canonicalize_templates(forms: DataFrame) -> DataFrame:
    """Group forms with the same constant words under one `template_id`, using the most frequent template text."""
    constant_words = (
        r"array_join(regexp_extract_all(lower(template), r'[\p{L}\p{M}]+', 0), ' ')"
    )
    with_id = materialize(
        forms.selectExpr("*", f"left(sha2({constant_words}, 256), 16) AS template_id"),
        "templates",
    )
    templates = (
        with_id.groupBy("template_id", "template")
        .agg(*aliased_columns(failures="sum(failures)"))
        .groupBy("template_id")
        .agg(
            *aliased_columns(
                template="max(struct(failures, template)).template",
                template_failures="sum(failures)",
            )
        )
    )
    return lookup_join(
        with_id.select("form_id", "template_id"), templates, ["template_id"]
    )
