"""Test that extraction returns exactly the article text for synthetic sites with common layouts."""

import random

import pytest

from tests.llm.corpus import generate_sentence
from tests.support import create_df, collect_sorted_tuples
from tillstream.llm.page_outline import parse_blocks
from tillstream.llm.page_slots import extract_article_text
from tillstream.llm.page_templates import extract_main_text
from tillstream.llm.tables import PAGES_SCHEMA

LAYOUTS = {
    "state-class": "<ul>{links}</ul><h1>{title}</h1><div class='text has-comments'>{body}</div><div id=footer>{line}",
    "comments-beside": "<main><div class=x><h1>{title}</h1>{body}</div><div class=y><h3>Said</h3>{comments}</div>",
    "comments-within": "<article><h1>{title}</h1>{body}<div class=y><h3>Your say</h3>{comments}</div></article>",
    "counted-comments": "<div class=post><h1>{title}</h1>{body}<section><h3>{number} Comments</h3>{comments}</section>",
    "wrapped-paragraphs": "<div class=story><h1>{title}</h1>{wrapped}</div><div class=rail><ul>{links}</ul></div>",
    "split-body": (
        "<div class=story><h1>{title}</h1><div class=story-top>{first}</div><div class=ad>{line}</div>"
        "<div class=story-rest>{rest}</div><div class=story-date><p>Day {number}</div></div>"
    ),
    "table": "<table><tr><td><ul>{links}</ul><td><h1>{title}</h1>{broken}<tr><td colspan=2>Copyright Example</table>",
    "bare": "<div><a href=/>Home</a></div><h1>{title}</h1>{body}<hr><div>Copyright Example</div>",
    "site-name-as-headline": (
        "<div id=hd><h1>Example</h1><ul>{links}</ul></div><div id=wrap><div id=c><h2>{title}</h2>"
        "<div class=meta>Day {number}</div><div class=txt>{body}</div></div><div id=s><h3>About</h3><p>{line}</div>"
    ),
    "titled-links": "<div class=k><h1>{title}</h1>{body}<div class=z><h3>More: {line}</h3><ul>{links}</ul></div></div>",
    "teasers": "<main><article><h1>{title}</h1>{body}</article><section>{teasers}</section></main>",
    "advert-label": "<article><h1>{title}</h1>{first}{advert}{rest}</article>",
}
PAGES_PER_SITE = 24


def build_page(layout: str, page_number: int) -> tuple[str, str]:
    """Return the HTML and expected article text for a page in the given layout."""
    rng = random.Random(page_number)

    def generate_text(*word_counts: int) -> str:
        return generate_sentence(rng.choice(word_counts), rng.getrandbits(40))

    title = generate_text(6)
    paragraphs = [generate_text(3, 12, 40, 90) for _ in range(rng.randint(2, 7))]
    first, *rest = [f"<p>{paragraph}</p>" for paragraph in paragraphs]
    markup = LAYOUTS[layout].format(
        title=title,
        number=page_number,
        first=first,
        rest="".join(rest),
        body=first + "".join(rest),
        wrapped="".join(
            f"<div class=block>{paragraph}</div>" for paragraph in [first, *rest]
        ),
        broken="<br><br>".join(paragraphs),
        line=generate_text(8),
        links="".join(f"<li><a href=/>{generate_text(2, 6)}</a>" for _ in range(5)),
        comments="".join(
            f"<div class=r><b>user{i}</b><p>{generate_text(8, 90)}</div>"
            for i in range(page_number % 5)
        ),
        teasers="".join(
            f"<article><h3><a href=/>{generate_text(5)}</a></h3><p>{generate_text(30)}</article>"
            for _ in range(3)
        ),
        advert="<p>Advertisement</p>" * (page_number % 2),
    )
    return markup, "\n".join([title, *paragraphs])


@pytest.fixture(scope="module")
def extracted(spark) -> dict[str, str]:
    pages = [
        (layout, page_number)
        for layout in LAYOUTS
        for page_number in range(PAGES_PER_SITE)
    ]
    rows = [
        (i, f"http://{layout}.example.com/{n}", build_page(layout, n)[0])
        for i, (layout, n) in enumerate(pages)
    ]
    return dict(
        collect_sorted_tuples(
            extract_main_text(create_df(spark, PAGES_SCHEMA, rows)), "url", "text"
        )
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text_for_each_layout(extracted, layout):
    for page_number in range(PAGES_PER_SITE):
        assert (
            extracted[f"http://{layout}.example.com/{page_number}"]
            == build_page(layout, page_number)[1]
        )


@pytest.mark.parametrize(
    "markup, expected",
    [
        (
            "<article><h1>T</h1><p>a<h2>Related stories</h2><p>b<h3>c</h3><h2>U</h2><p>d",
            "T\na\nU\nd",
        ),
        (
            "<article><h1>T</h1><p>a<div><h3>Comments (2)</h3><div><p>b</div></div><p>c",
            "T\na\nc",
        ),
        (
            "<article><h1>Comments</h1><p>a<h2>Responses</h2><p>b",
            "Comments\na\nResponses\nb",
        ),
        ("<h2>Comments</h2><p>a", ""),
    ],
)
def test_skips_comment_and_related_sections_until_article_resumes(markup, expected):
    assert extract_article_text(parse_blocks(markup)) == expected
