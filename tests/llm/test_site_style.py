"""All pages defined in these tests are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelcast.llm import jobs
from panelcast.llm.corpus import SCHEMAS
from panelcast.llm.dom import Page
from panelcast.llm.site_style import extract_main_text
from tests.llm.brute_force import extract_article_text
from tests.llm.texts import generate_words
from tests.support import make_df, collect_sorted_tuples


def _extract_texts(spark, pages, **options) -> list[str]:
    pages_df = make_df(
        spark,
        SCHEMAS["pages"],
        [(page_id, *page) for page_id, page in enumerate(pages)],
    )
    rows = sorted(
        extract_main_text(
            pages_df.withColumns({"text": F.lit(1), "layout": F.lit(2)}), **options
        ).collect()
    )
    assert all(row.n_chars == len(row.text) for row in rows)
    return [row.text for row in rows]


def _generate_line(seed: int) -> str:
    return " ".join(generate_words(25, seed))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<P>a <b>b</b>c<p>d<br>e</p>f", ["a bc", "d", "e", "f"]),
        (
            "a &amp;lt; &#x41;&eacute;\n\t b < c &unknown;",
            ["a &lt; Aé b < c &unknown;"],
        ),
        (
            '<script>"</p><p>x"</script><style>p{}</style><!-- <p>x --><p title="a>b">y',
            ["y"],
        ),
        ('<p>a <span class="ad">x<span>x</span>x</span> b<button>x</button>', ["a b"]),
        ("<ul><li>a<li>b</ul></div></p>c<p", ["a", "b", "c"]),
        ("a<script>never closed", ["a"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=[
        "implied ends",
        "references",
        "no text",
        "inline adverts",
        "stray tags",
        "cut off",
        "deep",
    ],
)
def test_parses_malformed_html_into_text_blocks(markup, blocks):
    assert [text for _, text, _ in Page("http://a.example", markup).blocks] == blocks


def test_entropy_alone_removes_site_boilerplate(spark):
    notice = (
        "We use cookies, and a long notice says so on every page of this site. " * 9
    )

    def build_page(seed: int) -> str:
        links = f'<div><a href="/">{_generate_line(seed + 500)}</a></div>'
        article = f"<div><h1>Story {seed}</h1><p>{_generate_line(seed)}<p>Thanks for reading.</div>"
        return f"<div><div>{notice}</div>{links}{article}<div><p>Offer {seed % 2}</p></div></div>"

    pages = [
        (f"https://{'A' if seed % 2 else 'a'}.example:80/{seed}", build_page(seed))
        for seed in range(12)
    ]
    *site_texts, other_site_text = _extract_texts(
        spark, [*pages, ("http://b.example", build_page(0))], trust_markup=False
    )
    assert site_texts == [
        f"Story {seed}\n{_generate_line(seed)}\nThanks for reading."
        for seed in range(12)
    ]
    assert notice.strip() in other_site_text


def test_combines_markup_hints_and_entropy_to_remove_boilerplate(spark):
    def build_page(seed: int) -> str:
        article = f"<header><h1>Title {seed}</h1></header><p>{_generate_line(seed)}</p><div>Support our work today.</div>"
        boilerplate = f'<div id="reader-comments"><p>{_generate_line(seed + 50) * 9}</div><div>{_generate_line(seed + 100)}</div>'
        return f"<header>Site {seed}</header><article>{article}<form>{seed}</form></article>{boilerplate}"

    pages = [
        *(("http://a.example", build_page(seed)) for seed in range(4)),
        ("http://b.example", build_page(4)),
    ]
    expected = [f"Title {seed}\n{_generate_line(seed)}" for seed in range(5)]
    assert _extract_texts(spark, pages) == [
        *expected[:4],
        f"{expected[4]}\nSupport our work today.",
    ]


def test_preserves_article_inside_boilerplate_like_wrapper(spark):
    article = f"<p>{_generate_line(1)}</p>"
    pages = [
        f"<form><nav>Menu</nav><article>{article}</article><div>Beside it</div></form>",
        f'<div class="page has-sidebar">{article}<div class="sidebar">Beside it</div></div>',
        f'<div>{article}</div><section id="comments"><article><p>{_generate_line(2) * 5}</article></section>',
    ]
    assert (
        _extract_texts(spark, [(None, page) for page in pages])
        == [_generate_line(1)] * 3
    )


def test_handles_null_empty_long_and_duplicate_pages(spark):
    long_text = "\n".join(map(_generate_line, range(3000)))
    duplicate = ("http://a.example", "<div><h1>Title</h1><p>The only story.</p></div>")
    pages = [
        (None, None),
        ("", ""),
        ("x", "<nav>menu</nav>"),
        duplicate,
        duplicate,
        (None, long_text.replace("\n", "<p>")),
    ]
    assert _extract_texts(spark, pages) == [
        "",
        "",
        "",
        *["Title\nThe only story."] * 2,
        long_text,
    ]
    assert _extract_texts(spark, []) == []


def test_main_text_job_matches_reference_on_corpus(spark, medium_dir, column_of):
    expected = [
        (page_id, extract_article_text(markup))
        for page_id, markup in column_of("pages", "html").items()
    ]
    assert collect_sorted_tuples(
        jobs.page_main_text(spark, medium_dir).select("page_id", "text")
    ) == sorted(expected, key=repr)
