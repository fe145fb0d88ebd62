"""Tests for main-text extraction. The pages are synthetic, with handwritten layouts not seen during training."""

import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from heliofleet.llm import queries
from heliofleet.llm.maintext import extraction
from heliofleet.llm.maintext.dom import parse_pages
from heliofleet.llm.maintext.tree_model import group_nodes_by_depth, sum_product
from tests.helpers import collect_sorted
from tests.llm.corpus import table, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, html string"
TITLE = "Harbour bridge reopens after repairs"
FIRST_PARAGRAPH = "The old harbour bridge opened to traffic again on Monday, eleven months after engineers found cracks in it."
SECOND_PARAGRAPH = "Commuters had been sent on a detour of nine kilometres, and shops on both banks lost a third of their trade."
THIRD_PARAGRAPH = "The council expects the new bearings to last for sixty years, provided that heavy lorries keep to the tunnel."
READER_COMMENT = "I have crossed that thing every day for twenty years and it has never once felt safe to me, whatever they say."
ARTICLE = f"{TITLE} {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} {THIRD_PARAGRAPH}"
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "Politics", "Sport", "About us")
)
LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">Daily Tide</a></h1><p>News from the coast since 1890.</p></header>
        <nav><ul>{LINKS}</ul></nav><main><article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}</p>
        <aside><p>{READER_COMMENT}</p></aside><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p><footer>Filed under transport</footer></article>
        <section id="comments"><h2>3 comments</h2>{f"<article><p>{READER_COMMENT} {READER_COMMENT}</p></article>" * 3}</section></main>
        <footer><p>{READER_COMMENT}</p></footer>""",
    "named": f"""<div id="cookieBanner">{READER_COMMENT}<button>Fine</button></div><div class="topnav"><ul>{LINKS}</ul></div>
        <div class="page with-sidebar"><div class="sidebar"><h3>About</h3><p>{READER_COMMENT}</p></div><div class="post">
        <h1>{TITLE}</h1><div class="entry"><p>{FIRST_PARAGRAPH}<div class="ad-slot">{READER_COMMENT}</div><p>{SECOND_PARAGRAPH}<p>{THIRD_PARAGRAPH}</div>
        <div class="comment-list"><div class="comment"><p>{READER_COMMENT}</p></div></div></div></div>""",
    "meaningless names": f"""<div class="x1"><ul>{LINKS}</ul></div><div class="x2">We use cookies to count visits.</div>
        <div class="x3"><div class="x4"><h1>{TITLE}</h1><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div><div>{THIRD_PARAGRAPH}</div></div>
        <div class="x5">{f'<div class="x6"><span>reader 12</span><p>{READER_COMMENT}</p></div>' * 6}</div></div>
        <div class="x7">&copy; Daily Tide. All rights reserved.</div>""",
    "table": f"""<table><tr><td colspan=2><b>Daily Tide</b><tr><td><ul>{LINKS}</ul><td><h1>{TITLE}</h1>
        {FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br><br>{THIRD_PARAGRAPH}<tr><td colspan=2>Copyright Daily Tide</table>""",
    "one form": f"""<form><div class="menu"><ul>{LINKS}</ul></div><div><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>
        <p>{THIRD_PARAGRAPH}</p></div><div><p>Get our newsletter every morning.</p><input name="mail"></div></form>""",
    "sections": f"""<nav><ul>{LINKS}</ul></nav><article><h1>{TITLE}</h1><section><p>{FIRST_PARAGRAPH}</p></section>
        <form><p>{READER_COMMENT}</p><input></form><section><p>{SECOND_PARAGRAPH}</p><blockquote>{THIRD_PARAGRAPH}</blockquote></section>
        <div><h3>More stories</h3><ul>{LINKS}</ul></div></article>""",
    "bare": f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>",
    "flat": f"""<nav><ul>{LINKS}</ul></nav><div class="notice">{READER_COMMENT}</div><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p>
        <p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p><footer>{READER_COMMENT}</footer>""",
}


@pytest.fixture(scope="module")
def model(spark):
    return extraction.train_extractor(extraction.generate_synthetic_pages(spark))


def test_sum_product_matches_brute_force_enumeration():
    parent = np.array([-1, 0, 1, 1, 0, -1, 5])
    depth = np.array([0, 1, 2, 2, 1, 0, 1])
    log_potentials = np.random.default_rng(1).normal(size=(7, 2, 2))
    nodes = np.arange(7)
    weights = np.zeros((7, 2, 2))
    for states in product((0, 1), repeat=7):
        indices = nodes, np.array([*states, 0])[parent], states
        weights[indices] += np.exp(log_potentials[indices].sum())
    joint, log_partition = sum_product(
        log_potentials, parent, group_nodes_by_depth(depth)
    )
    assert joint == pytest.approx(weights / weights[0].sum())
    assert log_partition == pytest.approx(np.log(weights[0].sum()))


def test_extracts_exact_article_text_from_sample_pages(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    extracted_df = queries.page_main_text(spark, data_dir)
    pages = extracted_df.join(
        queries.read_table(spark, data_dir, "pages"), "page_id"
    ).collect()
    assert len(pages) == 250
    for page in pages:
        article = re.sub(
            "<[^>]*>",
            " ",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        assert page.text == " ".join(
            html.unescape(article).split()
        ) and page.n_chars == len(page.text)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(model, layout):
    page = f"<html><head><title>{TITLE} | Daily Tide</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extraction.extract_main_text_batch(pa.array([page]), model).to_pylist() == [
        ARTICLE
    ]


@pytest.mark.parametrize(
    ("markup", "runs"),
    [
        (
            "<P>un<b>bro</b>ken\n &amp;lt; &#x41;&nbsp;&eacute;<BR>next",
            ["unbroken &lt; A é next"],
        ),
        (
            "<p title='a>b'>1 < 2<!-- <p>no --><script>'</p>'</script></p>tail<p class=\"cut",
            ["1 < 2", "tail"],
        ),
        (
            "<div hidden><div>no</div>no</div><div>a<span style='display: none'>no</div>b",
            ["a", "b"],
        ),
        (
            "<ul><li>one<li>two<select><option>no</select></ul><svg/><hr>x<style>no",
            ["one", "two", "x"],
        ),
        (f"&#{'9' * 5000};", ["�"]),
    ],
    ids=range(5),
)
def test_parsed_text_matches_browser_rendering(markup, runs):
    assert [text for text in parse_pages([markup]).texts if text] == runs


def test_handles_edge_case_pages(spark, model):
    long_page = (
        f"<article><h1>{TITLE}</h1>{f'<p>{FIRST_PARAGRAPH}</p>' * 20_000}</article>"
    )
    expected_by_html = {
        None: "",
        "": "",
        "<html><script>only()</script>": "",
        "<a " * 100_000: "",
        FIRST_PARAGRAPH: FIRST_PARAGRAPH,
        "<div>" * 5000 + LAYOUTS["sections"]: ARTICLE,
        long_page: " ".join([TITLE, *[FIRST_PARAGRAPH] * 20_000]),
    }
    df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, enumerate([*expected_by_html, FIRST_PARAGRAPH])),
        "text",
    )
    extracted_df = extraction.extract_main_text(df, model)
    assert extracted_df.columns == df.columns
    assert [text for _, text in collect_sorted(extracted_df, "page_id", "text")] == [
        *expected_by_html.values(),
        FIRST_PARAGRAPH,
    ]
    assert (
        collect_sorted(
            extraction.extract_main_text(table(spark, PAGES_SCHEMA, []), model)
        )
        == []
    )


def test_model_learns_from_training_labels(spark):
    page_template = f"<article><p>{FIRST_PARAGRAPH}</p></article><footer{{}}>{READER_COMMENT}</footer>"
    labelled_df = table(
        spark,
        PAGES_SCHEMA,
        [(1, page_template.format(' data-label="content"'))] * 20 + [(2, None)],
    )
    footer_model = extraction.train_extractor(labelled_df)
    assert extraction.extract_main_text_batch(
        pa.array([page_template.format("")]), footer_model
    ).to_pylist() == [READER_COMMENT]
    with pytest.raises(ValueError, match="no labelled pages"):
        extraction.train_extractor(table(spark, PAGES_SCHEMA, []))
