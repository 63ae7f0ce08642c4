import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import generate_sentence
from tests.support import get_data_dir, create_df, settings, collect_sorted_tuples
from tillstream.llm import queries
from tillstream.llm.page_outline import parse_blocks
from tillstream.llm.page_slots import extract_article_text
from tillstream.llm.page_templates import deduce_templates, extract_main_text
from tillstream.llm.tables import PAGES_SCHEMA, read_pages


def unlabelled_page(number: int) -> tuple[str, str]:
    """Return a synthetic HTML page with no semantic markup, and its expected article text."""
    title = generate_sentence(5, number)
    paragraphs = [
        generate_sentence(3 + 9 * (number % 7), 1000 * number + i)
        for i in range(1, 2 + number % 3)
    ]
    comments = [
        generate_sentence(30, 1000 * number + 500 + i) for i in range(number % 5)
    ]
    replies = [
        f"<div class=r><div class=n>u{i}</div><p>{comment}</p></div>"
        for i, comment in enumerate(comments)
    ]
    page = f"""<html><body class="page-{number}"><div class=a><h1>The Daily Example</h1>
        <ul><li><a href=/>Start</a><li><a href=/x>{generate_sentence(2, number + 50)}</a></ul></div>
        <div class=b>{generate_sentence(150, 999_999)}</div>
        <div class=c><h1>{title}</h1>
          <div class=d><p>{paragraphs[0]}<div class=e>{generate_sentence(25, 888_000 + number % 2)}</div>
            {"".join(f"<p>{paragraph}</p>" for paragraph in paragraphs[1:])}
            <ul><li><a href=/y>{generate_sentence(6, number + 70)}</a></ul><p>Thank you for reading.</p></div>
          <div class=f>{"".join(replies)}</div></div>
        <div class=g>Served in {number} ms</div>"""
    return page, "\n".join([title, *paragraphs])


@pytest.mark.parametrize(
    "page, expected",
    [
        ("", ""),
        ("just text", "just text"),
        ("<nav>Menu</nav><footer>Legal</footer>", ""),
        (
            "<p> a &amp;lt;\n b&nbsp;<b>c</b>d &#233;&#x41; 1 < 2<p>e<br>f",
            "a &lt; b cd éA 1 < 2\ne\nf",
        ),
        (
            '<title>T</title><script>x="</p><p>"</script><!-- <p>no --><P title="a>b">yes</P><style>p{}',
            "yes",
        ),
        (
            "<article><p>a <span class=ad>b <span>c</span></span> d<button>e</button><p hidden>f</article>",
            "a d",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1>By me</header><p>a<p>a</article>",
            "T\na\na",
        ),
        (
            "<article><p>a</p><section id=comments><p>a much longer reply</p></section><form>b</form></article>",
            "a",
        ),
        (
            "<article><h2>a</h2><ul><li>b<li>c</ul><table><tr><td>d<td>e</table></div></article>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<form><div class=has-sidebar><h1>T</h1><p>The text.</p></div></form>",
            "T\nThe text.",
        ),
        (
            "<div><p>A teaser that is longer than the article.</div><article><p>Short.</article>",
            "Short.",
        ),
        (
            "<article class='post long tag-ads'><h2 id=search>T</h2><pre>a <i class=comment>b</i></pre>",
            "T\na b",
        ),
        (
            "<article><p>a<ul><li>b<li><a href=/>Another story</a></ul></article>",
            "a\nb",
        ),
        (
            f"<h1>T</h1><p>By me<p>{generate_sentence(20)}<div class=c1><p>{generate_sentence(200)}</div>",
            f"T\n{generate_sentence(20)}\n{generate_sentence(200)}",
        ),
        (
            "<h2>T</h2><div class=col-8><p>The text.</div><div class=col-4><p>Other</div>",
            "T\nThe text.",
        ),
        (
            "<div><p>Top</div><div><h1>T</h1><div>One.</div><div>Two.</div></div><div><p>End</div>",
            "T\nOne.\nTwo.",
        ),
        (
            "<table><tr><td><p>Left<td><h2>T</h2><p>The text.<td><p>Right</table>",
            "T\nThe text.",
        ),
    ],
)
def test_extracts_article_text_without_template(page, expected):
    assert extract_article_text(parse_blocks(page)) == expected


@given(
    st.lists(
        st.sampled_from(
            '< > </ <p> </p> <div </div> <li> <a> </a> <h1> <td> <article> <!-- " = & a'.split()
        )
    )
)
def test_malformed_html_yields_trimmed_lines(parts):
    text = extract_article_text(parse_blocks(" ".join(parts)))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_long_deeply_nested_pages_are_not_truncated():
    assert extract_article_text(
        parse_blocks("<div>" * 20_000 + "<p>a" * 50_000 + '<a x="' * 50_000)
    ) == "\n".join("a" * 50_000)


@pytest.mark.parametrize("broadcast_bytes", [10_000_000, -1])
def test_template_separates_article_from_unlabelled_boilerplate(spark, broadcast_bytes):
    pages, articles = zip(*map(unlabelled_page, range(1, 31)))
    rows = [
        (i, f"https://News.example.com:80/{i}", page) for i, page in enumerate(pages)
    ]
    assert not any(
        extract_article_text(parse_blocks(page)) == article
        for page, article in zip(pages, articles)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        actual = collect_sorted_tuples(
            extract_main_text(create_df(spark, PAGES_SCHEMA, rows + rows[:1])),
            "page_id",
            "text",
        )
    assert actual == [(0, articles[0]), *enumerate(articles)]


def test_minority_layout_keeps_template_on_large_host(spark):
    majority_pages = [
        (f"<article><p>{generate_sentence(20, i)}</article>", generate_sentence(20, i))
        for i in range(2000)
    ]
    pages, articles = zip(*map(unlabelled_page, range(1, 31)), *majority_pages)
    rows = [(i, f"http://example.com/{i}", page) for i, page in enumerate(pages)]
    assert collect_sorted_tuples(
        extract_main_text(create_df(spark, PAGES_SCHEMA, rows)), "page_id", "text"
    ) == list(enumerate(articles))


@pytest.mark.parametrize("broadcast_bytes", [10_000_000, -1])
def test_retains_all_host_layouts_with_template_rows_bounded_by_page_size(
    spark, broadcast_bytes
):
    site = [unlabelled_page(number) for number in range(1, 31)]
    sections = [
        (page.replace("<div class=", f"<div class=s{i}"), text)
        for i in range(80)
        for page, text in site
    ]
    cases = [("http://a.example.com", page, text) for page, text in sections]
    cases += [("http://b.example.com", page, text) for page, text in site]
    cases += [
        cases[0],
        ("http://a.example.com", None, ""),
        (None, "<p>No address", "No address"),
    ]
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(i, url, page) for i, (url, page, _) in enumerate(cases)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        actual = collect_sorted_tuples(extract_main_text(pages_df), "page_id", "text")
    assert actual == [(i, text) for i, (_, _, text) in enumerate(cases)]
    (max_template_size,) = (
        deduce_templates(pages_df).selectExpr("max(size(template))").first()
    )
    assert max_template_size <= max(len(parse_blocks(page)) for page, _ in site)


def test_template_nests_equivalence_classes_and_excludes_unordered_ones(spark):
    def build_page(number: int) -> str:
        headings = (
            ["<h2>x{number}</h2>", "<h3>y{number}</h3>"][:: 1 if number % 4 else -1]
            if number % 2 == 0
            else []
        )
        return f"<div>{''.join(headings).format(number=number)}<ul>{'<li><p></p></li>' * (1 + number % 3)}</ul></div>"

    rows = [(i, f"http://example.com/{i}", build_page(i) + " " * i) for i in range(24)]
    (template,) = deduce_templates(create_df(spark, PAGES_SCHEMA, rows)).collect()
    tags = {block.token: block.place.tag for block in parse_blocks(build_page(0))}
    entries = {tags[entry.token]: entry for entry in template.template}
    assert set(entries) == {"body", "div", "ul", "li", "p"}
    assert (
        entries["li"]["class"]
        == entries["p"]["class"]
        != entries["ul"]["class"]
        == entries["body"]["class"]
    )
    assert (entries["p"].parent_class, entries["ul"].parent_class) == (
        entries["ul"]["class"],
        None,
    )


def test_preserves_duplicate_articles_and_commonly_shared_lines(spark):
    duplicate_rows = [
        (
            i,
            f"http://a.example.com/{i}",
            f"<article><h1>T</h1><p>{generate_sentence(20)}</article>{i}",
        )
        for i in range(8)
    ]
    texts = [
        (
            f"{generate_sentence(20, i)}\nA much quoted line."
            if i % 2
            else generate_sentence(20, i)
        )
        for i in range(12)
    ]
    shared_line_rows = [
        (8 + i, f"http://b.example.com/{i}", "<p>" + text.replace("\n", "<p>"))
        for i, text in enumerate(texts)
    ]
    edge_case_rows = [
        (20, None, "<p>No address"),
        (21, "http://b.example.com/", None),
        (None, "", ""),
    ]
    actual = collect_sorted_tuples(
        extract_main_text(
            create_df(
                spark, PAGES_SCHEMA, duplicate_rows + shared_line_rows + edge_case_rows
            )
        ),
        "page_id",
        "text",
    )
    assert [text for _, text in actual] == [
        "",
        *[f"T\n{generate_sentence(20)}"] * 8,
        *texts,
        "No address",
        "",
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_sample_page_text_matches_article_element(spark, scale):
    expected = []
    for page_id, url, page in collect_sorted_tuples(
        read_pages(spark, get_data_dir(scale))
    ):
        parts = re.split(
            "</?(?:h1|p|b|br)>",
            page[page.index("<article>") + 9 : page.index("</article>")],
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert (
        collect_sorted_tuples(queries.page_texts(spark, get_data_dir(scale)))
        == expected
    )
