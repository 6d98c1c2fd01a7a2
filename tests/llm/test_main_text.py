"""Tests for main-text extraction on synthetic pages with known article text."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import jobs, main_text
from holdfast.operators.reshape import create_local_dataframe
from tests.comparison import assert_rows_equal
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.samples import write_tables

ARTICLE_TEXT = "A first paragraph that is long enough to carry the page."
HTML_WITH_BOILERPLATE = f"""<!DOCTYPE html><html><head><title>Site <b></title><style>p{{}}</style>
<script>var end = "</p></article>";</script></head><body class="has-sidebar">
<header><h1>Site name</h1></header><div id="cookieNotice">We use many cookies on this site.</div>
<nav><ul><li><a href="/?a>b">Home<li><a href=/x>Other</a></ul></nav>
<div>Some words that no class gives away, before the article.</div>
<main><ARTICLE class="post tag-social"><header><h1>Caf&eacute; &amp;amp; b&#97;r</h1></header>
<p>{ARTICLE_TEXT}<div class="ad-slot"><p>Buy all of these fine things today.</div>
<p class=promo>Subscribe<p>In<b>line</b>&nbsp;\n <a href="#">link</a><br>1 < 2<!-- <p>no --></p>
<ul><li>One<li>Two</ul><form><label>Email</label><button>Send</button></form>
<p hidden>Secret</p><p>End<span class="share">Share</span>.</p><footer>Tags</footer>
<section id="comments"><article><p>{generate_text(200, 1)}</p></article></section></ARTICLE>
<article><p>A teaser for another story.</p></article></main><aside>{generate_text(200, 2)}</aside>"""
HTML_FRAGMENTS = "< > </ <p <li <nav <main <!-- <script = ' \" &# x / <h1> </h1> <div> </div>".split()


def generate_page(seed, labelled=True):
    """Return a page's HTML and article text. Unlabelled pages use a plain ``<div>`` for each section."""
    rng = random.Random(seed)
    blocks = [
        generate_text(rng.randint(1, 60), seed * 9 + i)
        for i in range(rng.randint(3, 8))
    ]
    menu = "".join(
        f"<li><a href='/'>{generate_text(2, seed + i)}</a></li>" for i in range(6)
    )
    article = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    sections = {
        "header": generate_text(9, seed + 1),
        "nav": f"<ul>{menu}</ul>",
        "article": article,
        "aside": f"<ul>{menu}</ul>",
        "footer": generate_text(12, seed + 2),
    }
    elements = (
        (tag if labelled else "div", content) for tag, content in sections.items()
    )
    return "".join(f"<{tag}>{content}</{tag}>" for tag, content in elements), " ".join(
        blocks
    )


@pytest.fixture(scope="module")
def weights(spark):
    rows = [(generate_page(seed)[0],) for seed in range(50)] + [
        (None,),
        ("<p>no label</p>",),
    ]
    return main_text.fit_weights(
        with_conflicting_columns(create_local_dataframe(spark, rows, "html string"))
    )


def test_only_word_tokens_have_positive_weights(weights):
    assert all(
        (score > 0) == (kind.token == "#word")
        for kind, score in weights.learned.items()
    )
    div, paragraph = (
        main_text.TokenKind(tag, main_text.UNMARKED, False) for tag in ("div", "p")
    )
    assert weights.of(div) < 100 * weights.of(paragraph)


def test_learned_weights_extract_article_from_unlabelled_held_out_pages(weights):
    def compute_accuracy(pages, token_weights):
        return (
            sum(
                main_text.extract_text(html, token_weights) == text
                for html, text in pages
            )
            / 100
        )

    pages = [generate_page(seed, labelled=False) for seed in range(100, 200)]
    assert compute_accuracy(pages, weights) == 1
    no_h1_pages = [(html.replace("h1>", "p>"), text) for html, text in pages]
    assert (
        compute_accuracy(no_h1_pages, weights)
        == 1
        > compute_accuracy(no_h1_pages, main_text.TokenWeights({}))
    )


@pytest.mark.parametrize(
    "story",
    [
        "<div><h1>Title</h1><div><p>{}</p><p>The end.</p></div></div>",
        "<div><h2>Title</h2><div>{}</div><div>The end.</div></div>",
        "<main><section><h1>Title</h1>{}</section><section>The end.</section></main>",
        "<div class=post><div><h1>Title</h1>{}</div><p class=ad>Buy<div>The end.</div></div>",
        "<table><tr><td><a href=/>Home</a><td><h1>Title</h1><p>{}<p>The end.<td>Aside</table>",
    ],
)
def test_headline_determines_unlabelled_article_boundaries(weights, story):
    body = generate_text(80, 1)
    html = f"<div><h1>Site</h1>{generate_text(20, 2)}</div>{story.format(body)}<div>{generate_text(30, 3)}</div>"
    assert main_text.extract_text(html, weights) == f"Title {body} The end."


def test_training_can_extend_extraction_beyond_headline_container(spark, weights):
    html = f"<div><h1>Title</h1>{generate_text(60, 1)}</div><div>{generate_text(40, 2)}</div>"
    labelled_df = create_local_dataframe(
        spark, [(f"<article>{html}</article>",)] * 20, "html string"
    )
    first_part = f"Title {generate_text(60, 1)}"
    assert main_text.extract_text(html, weights) == first_part
    retrained_weights = main_text.fit_weights(labelled_df)
    assert (
        main_text.extract_text(html, retrained_weights)
        == f"{first_part} {generate_text(40, 2)}"
    )


def test_excludes_long_link_text_without_learned_weights():
    links = "".join(
        f"<p><a href='/{i}'>{generate_text(12, i)}</a></p>" for i in range(8)
    )
    html = f"<div>{links}</div><div><p>{ARTICLE_TEXT}</p></div><div>{links}</div>"
    assert main_text.extract_text(html, main_text.TokenWeights({})) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            HTML_WITH_BOILERPLATE,
            f"Café &amp; bar {ARTICLE_TEXT} Inline link 1 < 2 One Two End.",
        ),
        (
            f"<div>Words outside it.</div><main><p>{ARTICLE_TEXT}</p></main><p>More outside.",
            ARTICLE_TEXT,
        ),
        (f"<form><main><p>{ARTICLE_TEXT}</main></form>", ARTICLE_TEXT),
        (
            f"<div class=sidebar-left><h1>A</h1>{generate_text(60, 1)}<nav>Menu</nav>",
            f"A {generate_text(60, 1)}",
        ),
        (f"<article><p>{ARTICLE_TEXT}<script>never closed", ARTICLE_TEXT),
        (f"<article><p>{ARTICLE_TEXT}</p><a href='cut off", ARTICLE_TEXT),
        (
            f"<article><h1>A</h1><ul>{'<li><a href=/>Go</a>' * 3}</ul>{ARTICLE_TEXT}",
            f"A {ARTICLE_TEXT}",
        ),
        (
            f"<article>{ARTICLE_TEXT}<ul>{'<li>A <a href=/>source</a>' * 3}</ul>",
            ARTICLE_TEXT + " A source" * 3,
        ),
        ("<nav>Only a menu</nav>", ""),
        ("plain\ttext", "plain text"),
    ],
)
def test_handles_boilerplate_and_malformed_html(weights, html, text):
    assert main_text.extract_text(html, weights) == text


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_sum_span_matches_brute_force(scores):
    start, end = main_text.max_sum_span(scores)
    span_sums = [sum(scores[i:j]) for j in range(len(scores) + 1) for i in range(j + 1)]
    assert sum(scores[start:end]) == max(span_sums)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(weights, fragments):
    text = main_text.extract_text("".join(fragments), weights)
    assert text == " ".join(text.split())


def test_job_returns_all_rows_without_truncating_text(spark, tmp_path):
    long_page = "<article>" + "<div><b>word" * 30_000
    rows = [(1, None, ""), (2, "", ""), (3, long_page, " ".join(["word"] * 30_000))]
    rows += [(None, *generate_page(1))] * 2
    data_dir = write_tables(
        tmp_path,
        pages=[{"page_id": page_id, "html": html} for page_id, html, _ in rows],
    )
    expected = [(page_id, None, text, len(text)) for page_id, _, text in rows]
    assert_rows_equal(jobs.extract_main_text(spark, data_dir), expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        jobs.extract_main_text(spark, write_tables(tmp_path, pages=[])).collect() == []
    )
