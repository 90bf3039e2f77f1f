"""Tests for main-text extraction from HTML. The pages and hosts are synthetic."""

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import prose, table, with_conflicting_columns
from tests.rows import values
from viewtide.llm import queries
from viewtide.llm.articles import remove_boilerplate
from viewtide.llm.dom import align, parse_page, tree_of
from viewtide.llm.extraction import extract_main_text

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a &amp;amp; <b>b</b>c&#33;\n\t d <p>e<br>f", ["a &amp; bc! d", "e", "f"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style>a<!-- b -->c<![odd[d]]>",
            ["ac"],
        ),
        (
            "<nav>a</nav><form>b</form><div class='cookieNotice'>c</div><div class=shadow>d</div>",
            ["d"],
        ),
        ("<p class=ad><b>a<p>b<ul><li class=promo>c<li>d</ul><p hidden>e", ["b", "d"]),
        (
            "<form><main>a<section id=comments><article>b</article></section></main></form>",
            ["a"],
        ),
        ("</div></p>a<div><div>b", ["a", "b"]),
        (
            "<p>a <span hidden>b</span>c<div class=comment-list>d</div><div id=site-footer>e</div>",
            ["a c"],
        ),
        ("<div class=ad>Buy now</div>", []),
        ("<article></article><div class=ad-slot>Buy now</div>", []),
    ],
)
def test_remove_boilerplate_keeps_content_blocks(markup, blocks):
    assert [block.text for block in remove_boilerplate(*parse_page(markup))] == blocks


@given(
    st.lists(
        st.sampled_from(
            "<div> </div> <p> <td> <tr> <svg> </svg> <nav> <main> <a> <![ <!-- < &# x".split()
        )
    )
)
def test_any_markup_parses_to_tree_that_aligns_with_itself(fragments):
    shape, _ = parse_page("".join(fragments))
    assert align(shape, shape) == list(range(len(tree_of(shape).labels)))


def test_align_preserves_order_and_prefers_larger_subtree():
    page, _ = parse_page(
        "<div></div><div><ul></ul><table></table></div><section></section>"
    )
    seed, _ = parse_page(
        "<section></section><div><ol></ol><ul></ul><table></table></div>"
    )
    assert align(page, seed) == [0, None, 2, 4, 5, None]


def _reference_tree_match(
    page, page_node: int, seed, seed_node: int
) -> list[tuple[int, int]]:
    if page.labels[page_node] != seed.labels[seed_node]:
        return []
    dp_row = [[]] * (len(seed.children[seed_node]) + 1)
    for page_child in page.children[page_node]:
        prev_row, dp_row = dp_row, [[]]
        for i, seed_child in enumerate(seed.children[seed_node]):
            dp_row.append(
                max(
                    prev_row[i + 1],
                    dp_row[i],
                    prev_row[i]
                    + _reference_tree_match(page, page_child, seed, seed_child),
                    key=len,
                )
            )
    return [(page_node, seed_node), *dp_row[-1]]


def test_align_matches_recursive_reference():
    rng = random.Random(0)
    tags = "<div> </div> </div> <div></div> <ul> </ul> <ol></ol>".split()
    for _ in range(1000):
        page, seed = (
            parse_page("".join(rng.choices(tags, k=rng.randrange(50))))[0]
            for _ in range(2)
        )
        alignment = {
            page_node: seed_node
            for page_node, seed_node in enumerate(align(page, seed))
            if seed_node is not None
        }
        assert alignment == dict(
            _reference_tree_match(tree_of(page), 0, tree_of(seed), 0)
        )


def test_align_handles_deep_and_wide_trees():
    page, seed = (
        parse_page("<div>" * 3000 + first_child + "<ul></ul>" * 3000)[0]
        for first_child in ("<ol></ol>", "")
    )
    assert align(page, seed) == [*range(3001), None, *range(3001, 6001)]


def test_learns_template_of_wide_and_deep_pages(spark):
    def make_page(page_id: int, depth: int, width: int) -> str:
        menu = "<nav>" + "<div class=entry></div>" * (width + page_id) + "</nav>"
        return f"{menu}{'<div>' * depth}<div>{prose(99, 900)}</div><div>{prose(page_id, 10)}</div>"

    sizes = {
        "wide": (1, 2000),
        "deep": (100, 0),
        "both": (1500, 2000),
        "stubbed": (100, 2000),
    }
    rows = [
        (page_id, f"{host}.example/{page_id}", make_page(page_id, *size))
        for host, size in sizes.items()
        for page_id in range(12)
    ]
    extracted_df = extract_main_text(
        table(spark, [*rows, (12, "stubbed.example", "<p>Moved")], PAGES_SCHEMA)
    )
    expected = {url: prose(page_id, 10) for page_id, url, _ in rows} | {
        "stubbed.example": "Moved"
    }
    assert dict(values(extracted_df, "url", "text")) == expected


def _get_expected_article_text(markup: str) -> str:
    fragments = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", markup, re.S)[1]
    )
    return "\n".join(
        filter(
            None, (" ".join(html.unescape(fragment).split()) for fragment in fragments)
        )
    )


def _extract_text_by_page(spark, rows: list[tuple]) -> dict:
    return dict(
        values(extract_main_text(table(spark, rows, PAGES_SCHEMA)), "page_id", "text")
    )


def test_extracts_sample_articles(spark, sample_dir):
    pages_df = queries.read_table(spark, sample_dir, "pages").drop("url")
    for row in pages_df.join(
        queries.page_main_text(spark, sample_dir), "page_id", "left"
    ).collect():
        assert (row.text, row.n_chars) == (
            expected := _get_expected_article_text(row.html),
            len(expected),
        )


def test_wrapper_induction_extracts_sample_articles_without_semantic_markup(
    spark, sample_dir
):
    pages = (
        queries.read_table(spark, sample_dir, "pages")
        .select("page_id", "url", "html")
        .collect()
    )
    generic_pages = [
        (
            page_id,
            url,
            re.sub(r"<(/?)(?:nav|article|footer|div)\b[^>]*>", r"<\1div>", page),
        )
        for page_id, url, page in pages
    ]
    expected = {page_id: _get_expected_article_text(page) for page_id, _, page in pages}
    with_wrapper = _extract_text_by_page(spark, generic_pages)
    without_wrapper = _extract_text_by_page(
        spark, [(page_id, None, page) for page_id, _, page in generic_pages]
    )
    pages_per_host = Counter(url.split("/")[2] for _, url, _ in pages)
    shared_host_page_ids = [
        page_id for page_id, url, _ in pages if pages_per_host[url.split("/")[2]] > 2
    ]
    assert len(shared_host_page_ids) > len(pages) / 2
    assert [
        page_id
        for page_id in shared_host_page_ids
        if with_wrapper[page_id] != expected[page_id]
    ] == []
    assert (
        sum(
            without_wrapper[page_id] != expected[page_id]
            for page_id in shared_host_page_ids
        )
        > 5
    )
    assert all(expected[page_id] in with_wrapper[page_id] for page_id in expected)


def test_keeps_article_text_with_boilerplate_like_class_or_id(spark):
    body = prose(1, 12)
    sidebar = "<div class=sidebar>Elsewhere</div>"
    cases = [
        (
            f"<div class='post has-comments'><p>{body}</div><div id=comments>{prose(2, 40)}</div>",
            body,
        ),
        (f"<div class='layout with-sidebar'><div><p>{body}</div>{sidebar}</div>", body),
        (f"<div class=content-sidebar-wrap><div><p>{body}</div>{sidebar}</div>", body),
        (f"<div class=notice>{' '.join([body] * 9)}</div>", " ".join([body] * 9)),
        (
            f"<article><p>{body}<h2 id=related-work>Related work</h2><p>None</article>",
            f"{body}\nRelated work\nNone",
        ),
        (
            f"<article><p>{body}<section id=market-share>Half</section></article>",
            f"{body}\nHalf",
        ),
        (
            "<article>Bake the <a id=cookie-recipe>cookie dough</a> well.</article>",
            "Bake the cookie dough well.",
        ),
    ]
    extracted = _extract_text_by_page(
        spark,
        [
            (page_id, f"host{page_id}.example", page)
            for page_id, (page, _) in enumerate(cases)
        ],
    )
    assert extracted == {page_id: text for page_id, (_, text) in enumerate(cases)}


def test_article_revisions_are_not_treated_as_template(spark):
    lines = prose(1, 60).split("\n")
    rows = []
    expected = {}
    for host, (tag, timestamps) in enumerate(
        [("div", ("10:00", "11:30")), ("article", ("today", "yesterday"))]
    ):
        for timestamp in timestamps:
            page = f"<{tag}><h1>Title</h1><div>Updated {timestamp}</div><p>{'<p>'.join(lines)}</{tag}>"
            expected[len(rows)] = "\n".join(["Title", f"Updated {timestamp}", *lines])
            rows.append((len(rows), f"host{host}.example", page))
    assert _extract_text_by_page(spark, rows) == expected


def test_keeps_subheadings_and_drops_trailing_boilerplate_for_any_host_size(spark):
    rows, expected = [], {}
    for n_pages in (2, 7, 8, 40):
        for page_id in range(len(rows), len(rows) + n_pages):
            first = prose(page_id, 10)
            second = prose(page_id, 12, "ee")
            page = f"<article><h2>Ingredients</h2><p>{first}<h2>Method</h2><p>{second}<p>Follow us</article>"
            rows.append((page_id, f"host{n_pages}.example", page))
            expected[page_id] = f"Ingredients\n{first}\nMethod\n{second}"
    assert _extract_text_by_page(spark, rows) == expected


def test_learns_template_without_semantic_markup(spark, without_broadcasts):
    articles = {
        page_id: prose(page_id, 3 if page_id == 0 else 200).split("\n")
        for page_id in range(12)
    }

    def make_page(page_id: int) -> str:
        optional_block = "<table><tr><td>Only on some pages</table>" * (
            page_id % 5 == 1
        )
        body = "".join(f"<p>{line}" for line in articles[page_id])
        return (
            f"<div>{prose(99, 900)}</div>{optional_block}<div><div><p>Printed here{body}<p>Thank you for reading</div>"
            f"<div>{prose(-page_id - 1, 8, 'ee')}<ul><li><a>{prose(page_id, 300, 'oo')}</a></ul></div></div>"
        )

    rows = [
        (
            page_id,
            (
                f"https://User@One.example:80/{page_id}"
                if page_id % 2
                else f"one.example/{page_id}"
            ),
            make_page(page_id),
        )
        for page_id in range(12)
    ]
    extracted = values(
        extract_main_text(table(spark, rows + [rows[3]] * 200, PAGES_SCHEMA)),
        "page_id",
        "text",
    )
    assert len(extracted) == 212
    assert dict(extracted) == {
        page_id: "\n".join(lines) for page_id, lines in articles.items()
    }


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 80_000)
    page_template = "<article><p>{}<p>All rights reserved.</article>"
    rows = [
        (1, "http://a.example", None),
        (2, "http://a.example", ""),
        (3, None, "<p>no address"),
        (4, "::", "<div>" * 3000 + "deep"),
        (5, "http://b.example", long_text.replace("\n", "<p>")),
        *[(6, "http://c.example", "<p>twice")] * 2,
        *(
            (page_id, "http://d.example", page_template.format(page_id))
            for page_id in (7, 8)
        ),
        (None, "http://e.example", "no id"),
    ]
    expected_texts = ["", "", "no address", "deep", long_text, "twice", "twice"]
    expected_texts += ["7\nAll rights reserved.", "8\nAll rights reserved.", "no id"]
    extracted_df = extract_main_text(
        with_conflicting_columns(table(spark, rows, PAGES_SCHEMA))
    )
    assert values(extracted_df) == [
        (*row[:2], text) for row, text in zip(rows, expected_texts)
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []
