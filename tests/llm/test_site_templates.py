"""Reading pages, and removing the templates of their sites. All pages are made up for the test."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parqline.llm.html_tree import parse
from parqline.llm.page_text import main_text, subtrees
from parqline.llm.site_templates import extract_text, learn_templates
from tests.llm.corpus import (
    sort_rows,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import collect_by_key, frame

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_non_semantic_page(body):
    """Build a page with no semantic markup to identify its boilerplate."""
    return f"<div><div>Daily Gazette</div><div>Home | World</div></div><div>{body}<p>Printed on Sundays.</p></div>"


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<h1>A &amp; B</h1><p> x\n\t y&#33;&nbsp;&lt;p&gt; </p><p> </p>",
            ["A & B", "x y! <p>"],
        ),
        (
            "<p>in<b>line</b> <i>tags</i><br>go<p><b>x<br><P>y</p></b></i>z",
            ["inline tags go", "x", "y", "z"],
        ),
        (
            "<div>a<ul><li>b<li>c</ul>d</div><table><tr><td>e<td>f<tr><td>g</table>",
            list("abcdefg"),
        ),
        (
            "<!DOCTYPE html><title>t</title><style>p{}</style><script>a='</p>'</SCRIPT>x<!-- <p>c -->y",
            ["xy"],
        ),
        (
            "<p title='a>b' x=\">\">1 < 2 > 0 <3 <a@b.c></p><p>cut <b",
            ["1 < 2 > 0 <3 <a@b.c>", "cut"],
        ),
        (
            "<header>Site</header><nav>n</nav><p>x</p><aside>a</aside><form>f</form><footer>f</footer>",
            ["x"],
        ),
        (
            "<div class='top-ad'>a</div><div id=cookieNotice>c</div><div class='lead shadow'>x</div>",
            ["x"],
        ),
        (
            "<p hidden>a</p><p style='display: none'>b</p><p title='a hidden gem'>x</p>",
            ["x"],
        ),
        (
            "<div><a>Home</a> | <a>Shop</a></div><h2><a>T</a></h2><p>See <a>this</a> one</p>",
            ["T", "See this one"],
        ),
        ("<p>teaser</p><article><p>x</p><p><a>link</a></p></article>", ["x", "link"]),
        ("<p>teaser</p><main><p>x</p><p><a>Next page</a></p></main>", ["x"]),
        (
            "<div><h1>T</h1><p>the story</div><article>Nice!</article>",
            ["T", "the story"],
        ),
        ("<header><h1>Site</h1></header><article><h2>T</h2></article>Buy", ["T"]),
        ("<td>a<br>b<br>\n<br>c", ["a b", "c"]),
        (
            "<div id=q>Buy</div><div id=r><h1>T</h1><p>one<p>two</div><div id=s><p>Nice!</div>",
            ["T", "one", "two"],
        ),
        (
            "<div id=r><div id=t><h1>T</h1><p>by</div><div id=u><p>the story</div></div>Buy",
            ["T", "by", "the story"],
        ),
        (
            "<section><h1>T</h1><p>the story</section><div>Buy</div><section>more</section>",
            ["T", "the story", "more"],
        ),
        (
            "<article><header><h1>T</h1></header>x<div class=comments><article>c</article></div></article>",
            ["T", "x"],
        ),
        ("<article>teaser</article><article><h1>T</h1></article>", ["T"]),
        (
            "<form><div class='has-sidebar'><h1>Title</h1>text<div class=sidebar>s</div></div></form>",
            ["Title", "text"],
        ),
        (
            "<h1>T</h1><article class='post category-social tag-search'><p>the story</article>",
            ["T", "the story"],
        ),
        (
            "<article><h1>T</h1><div class='has-sidebar ad-free'>story</div><p class=no-comments>0",
            ["T", "story"],
        ),
        (
            "<div class=with-sidebar><h2>T</h2>story<div class='sidebar has-links'>long list</div>",
            ["T", "story"],
        ),
        (
            "<article><pre>x = 1 <span class=hljs-comment># one</span></pre></article>",
            ["x = 1 # one"],
        ),
        (
            "<article><h1>T</h1>x<section> <h2><b>2</b> Comments</h2><p>Nice!<p>No!</section>y",
            ["T", "x", "y"],
        ),
        (
            "<article><h1>Comments</h1><div><h2>Comments in C</h2>x</div>",
            ["Comments", "Comments in C", "x"],
        ),
        (
            "<article><h1>T</h1><div>x<h2>Comments</h2>y</div>",
            ["T", "x", "Comments", "y"],
        ),
        (
            "<article>x<p itemprop=comment>c<p aria-label='Advertisement'>a<p aria-label='Social life'>y",
            ["x", "y"],
        ),
        ("<article>x<video>Your browser is too old.</video></article>", ["x"]),
    ],
)
def test_extracts_main_text_from_single_page(html, blocks):
    assert main_text(parse(html)) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "fragment",
    [
        "<div>",
        "<h2>",
        "<b>",
        "</p>",
        "<a href='",
        "<!--",
        "<script ",
        "<",
        "<li><b>x",
        '<a ="',
        "<div><h1>t</h1>x",
    ],
)
def test_pathological_markup_takes_linear_time(fragment):
    start_time = time.process_time()
    main_text(parse(fragment * 50_000 + "end"))
    assert time.process_time() - start_time < 10


TAGS = [
    f"<{slash}{name}>"
    for name in "p b li div td tr article a h1 br hr".split()
    for slash in ("", "/")
]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [tag for tag in TAGS if "article" not in tag] + ["x", "y "] * 5
        ),
        max_size=40,
    )
)
def test_preserves_text_in_malformed_html(parts):
    text = "".join(part.strip() for part in parts if part[0] != "<")
    assert "".join(main_text(parse("<article>" + "".join(parts))).split()) == text


def test_subtree_is_identified_by_text_and_dom_path():
    (menu,) = subtrees(parse("<div><a class=on>Home</a> <a>Shop</a></div>"))
    assert subtrees(
        parse("<div id=1>\n<a href=/>Home</a><a class=on>Shop</a></div>")
    ) == [menu]
    assert menu not in subtrees(parse("<div><a>Home</a> <a>Cart</a></div>"))
    assert menu not in subtrees(
        parse("<section><div><a>Home</a> <a>Shop</a></div></section>")
    )


def test_subtree_is_boilerplate_only_if_markup_excludes_every_occurrence():
    page_subtrees = subtrees(
        parse("<nav><p>Home</p></nav><div>Buy</div><div class=ad>Buy</div>")
    )
    assert [subtree.is_furniture for subtree in page_subtrees] == [True, True, False]


def test_removes_recurring_subtrees_per_host(spark, split_small_groups):
    stories = {
        n: f"Story {n}" + "\n\nA popular quote." * (n % 3 == 0) for n in range(60)
    }
    bodies = {
        n: "".join(f"<p>{block}</p>" for block in story.split("\n\n"))
        for n, story in stories.items()
    }
    url_formats = ["https://news.example/{}", "http://user@NEWS.example:80?id={}"]
    rows = [
        (n, url_formats[n % 2].format(n), make_non_semantic_page(body))
        for n, body in bodies.items()
    ]
    rows += [
        (60, "https://news.example/", make_non_semantic_page("")),
        (61, "https://other.example/", make_non_semantic_page("Own")),
    ]
    pages_df = with_conflicting_columns(
        frame(spark, PAGES_SCHEMA, rows), "host", "template", "row", "text"
    )

    result_df = extract_text(pages_df)
    other_host_text = "Daily Gazette\n\nHome | World\n\nOwn\n\nPrinted on Sundays."
    assert collect_by_key(result_df, "page_id", "text") == stories | {
        60: "",
        61: other_host_text,
    }
    assert set(collect_sorted_tuples(result_df, "host", "template", "row")) == {
        ("mine",) * 3
    }

    new_pages_df = frame(
        spark,
        PAGES_SCHEMA,
        [(62, "https://news.example/new", make_non_semantic_page("Fresh"))],
    )
    assert collect_by_key(
        extract_text(new_pages_df, learn_templates(pages_df)), "page_id", "text"
    ) == {62: "Fresh"}


def test_keeps_shared_article_content_and_counts_duplicate_pages_once(spark):
    def make_article(n):
        return f"<article><p>Story {n}</p>{'<p>Quote</p>' * (n < 7)}<p>Follow us!</p></article>"

    rows = [(n, f"https://a.example/{n}", make_article(n)) for n in range(10)]
    rows += [
        (
            10 + n,
            f"https://b.example/?ref={n}",
            f"<div class=ad>{n}</div>The only story",
        )
        for n in range(10)
    ]
    expected = {n: f"Story {n}" + "\n\nQuote" * (n < 7) for n in range(10)}
    texts = collect_by_key(
        extract_text(frame(spark, PAGES_SCHEMA, rows)), "page_id", "text"
    )
    assert texts == expected | dict.fromkeys(range(10, 20), "The only story")


def extract_single_host_texts(spark, html_pages):
    rows = [(n, f"https://news.example/{n}", html) for n, html in enumerate(html_pages)]
    return [
        text
        for _, text in sorted(
            collect_by_key(
                extract_text(frame(spark, PAGES_SCHEMA, rows)), "page_id", "text"
            ).items()
        )
    ]


def test_removes_every_template_on_large_host(spark, split_small_groups):
    html_pages, stories = [], []
    for section, page_count in enumerate([300, 300, 300, 12, 3]):
        for n in range(page_count):
            blocks = [f"Story {section}.{n}"] + ["A popular quote."] * (n % 50 == 0)
            page = make_non_semantic_page(
                "".join(f"<p>{block}</p>" for block in blocks)
            )
            html_pages.append(
                page.replace("World", f"Desk {section}").replace(
                    "Sundays", f"weekday {section}"
                )
            )
            stories.append("\n\n".join(blocks))
    html_pages += [
        f"<p>Archive</p><p>Old story {n}</p><p>No longer updated.</p>"
        for n in range(60)
    ]
    html_pages += [f"<p>Brief {n}</p>" for n in range(100)]
    stories += [f"Old story {n}" for n in range(60)] + [
        f"Brief {n}" for n in range(100)
    ]
    assert extract_single_host_texts(spark, html_pages) == stories


def test_removes_template_notice_but_keeps_text_shared_by_revisions(spark):
    stories = [
        [f"Title {n}", f"Story {n}"] + ["A popular quote."] * (n % 2)
        for n in range(120)
    ]
    layouts = [(n % 3, f"<p>Follow desk {n % 3}!") for n in range(120)]
    stories += [["Live", "What is known so far.", f"Update {n}"] for n in range(60)]
    layouts += [("live", "")] * 60
    html_pages = [
        f"<div>Desk {section}</div><article><h1>{title}</h1><p>{'<p>'.join(blocks)}{notice}</article>"
        for (title, *blocks), (section, notice) in zip(stories, layouts)
    ]
    assert extract_single_host_texts(spark, html_pages) == list(
        map("\n\n".join, stories)
    )


def test_handles_edge_case_rows(spark):
    paragraphs = prose("long", 60_000).split("\n")
    rows = [
        (None, None, None),
        (1, "https://a.example", ""),
        (2, None, "<p>x"),
        (2, None, "<p>x"),
    ]
    rows += [(3, "no url %", "y"), (4, "https://a.example", "<p>".join(paragraphs))]
    expected = [
        (None, ""),
        (1, ""),
        (2, "x"),
        (2, "x"),
        (3, "y"),
        (4, "\n\n".join(paragraphs)),
    ]
    assert collect_sorted_tuples(
        extract_text(frame(spark, PAGES_SCHEMA, rows)), "page_id", "text"
    ) == sort_rows(expected)
    assert extract_text(frame(spark, PAGES_SCHEMA, [])).isEmpty()
