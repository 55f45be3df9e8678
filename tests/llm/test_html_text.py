"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flowloom.llm import queries
from flowloom.llm.decision_tree import fit_decision_tree
from flowloom.llm.html_blocks import extract_text_blocks
from flowloom.llm.html_text import (
    extract_block_features,
    extract_main_text,
    fit_block_tree,
)
from flowloom.operators.sizing import local_table
from tests.llm.support import (
    conflicting_columns_preserved,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

FIRST = random_text(1, 45)
SECOND = random_text(2, 30)
NOISE = random_text(3, 35)
MENU = "<ul><li><a href=/>Home</a><li><a href=/a>All the news</a><li><a href=/b>Contact</a></ul>"
BODY = f"<h1>The title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
MAIN_TEXT = f"The title {FIRST} Yes. {SECOND}"
HTML_FRAGMENTS = [
    *"<>/=\"'& a",
    "<p>",
    "</p>",
    "<h1>",
    "<!--",
    "<a href",
    "&#1;",
    "&#32;",
]

LAYOUTS = {
    "semantic": f"""<header>Site name</header><nav>{MENU}</nav><main><article>{BODY}
        <aside>{NOISE}</aside><footer>Filed under news</footer></article>
        <section id=comments><article><p>{NOISE}</article></section></main>
        <footer>{NOISE}</footer>""",
    "classes": f"""<body class="with-sidebar"><div class="cookie-notice">{NOISE}</div>{MENU}
        <div class="post-content">{BODY}<div class=adSlot>{NOISE}</div></div>
        <div class=comment><div class=content>{NOISE}</div></div><form><p>{NOISE}</form>""",
    "plain": f"<div>{MENU}</div><div>{BODY}</div><div>{MENU}</div><div>(c) 2024 Someone</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td><a href=/x>Terms of use</a></table>",
    "wrapped": f"<form><div class=sidebar-left>{MENU}<article>{BODY}</article></div></form>",
    "nameless": f"<div><p>{NOISE}</div>{MENU}<div>{BODY}</div><div><div><p>{NOISE}</div></div>",
    "body apart": f"""<div class=a>{NOISE}</div><div class=b><h1>The title</h1>
        <div class=c><p>{FIRST}<p>Yes.</div><div class=d>{NOISE}</div><div class=c><p>{SECOND}</div>
        <div class=e><div class=f>{NOISE}</div><div class=f>{NOISE}</div></div></div>""",
    "teaser cards": f"<div id=content>{BODY}</div><article><a href=/t>Another story</a></article>",
    "unmarked comments": f"<article>{BODY}</article><div><h3>3 replies</h3><p>{NOISE}</p></div>",
}


def main_text(page, tree=fit_block_tree()):
    blocks = extract_text_blocks(page)
    predictions = tree.predict(extract_block_features([blocks]))
    return " ".join(
        block.text for block, is_main in zip(blocks, predictions) if is_main
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == MAIN_TEXT


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a&amp;b &lt;i&gt; &#x41;&#00000000066; &amp;lt;", ["a&b <i> AB &lt;"]),
        (
            "<P>un<B>broken</b>\n\t word<br>next<p> <p>2 < 3",
            ["unbroken word next", "2 < 3"],
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><title>t</title>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            '<a title="a > b">link</a><p hidden>no<p style="display: none">no<p>yes',
            ["link", "yes"],
        ),
        (
            "<svg/><p>seen</p><select><option>no</select></div><p>cut <a href=",
            ["seen", "cut"],
        ),
        ("<![if old]>text<![endif]><!-- never closed <p>gone", ["text"]),
        ("<p>&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=range(7),
)
def test_extracts_blocks_from_malformed_and_edge_case_markup(page, expected):
    assert [block.text for block in extract_text_blocks(page)] == expected


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_extracts_normalized_text_from_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_features_include_adjacent_blocks_within_same_page():
    pages = [
        extract_text_blocks("<p>a b<p><a href=x>c</a> d e f<p>g"),
        [],
        extract_text_blocks("<p>h i j"),
    ]
    expected = [[2, 0, 0, 0, 4, 0.25], [4, 0.25, 2, 0, 1, 0], [1, 0, 4, 0.25, 0, 0]]
    assert extract_block_features(pages)[:, -6:].tolist() == [
        *expected,
        [3, 0, 0, 0, 0, 0],
    ]


def test_decision_tree_learns_nested_thresholds():
    features = np.random.default_rng(0).random((600, 3))
    labels = (features[:, 0] > 0.3) & (features[:, 2] <= 0.6)
    tree = fit_decision_tree(features[:400], labels[:400], max_depth=2, min_leaf=1)
    assert np.mean(tree.predict(features[400:]) == labels[400:]) > 0.97


def test_custom_training_labels_change_predictions(spark):
    rows = [("p", i, "unmarked", 0, i + 1, 0, int(i < 5)) for i in range(12)]
    count_fields = "heading int, words int, linked_words int"
    schema = f"page string, position int, zone string, {count_fields}, main int"
    tree = fit_block_tree(
        local_table(spark, [*rows, rows[0], ("q", *[None] * 6)], schema)
    )
    assert main_text(f"<p>short one<p>{FIRST}", tree) == "short one"


def test_extract_main_text_handles_edge_case_rows(spark):
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav>": "",
        LAYOUTS["semantic"]: MAIN_TEXT,
    }
    expected["<article>" + "<div><b>deep down" * 20_000] = " ".join(
        ["deep down"] * 20_000
    )
    pages_df = local_table(spark, zip([*expected, None]), "html string")
    rows = extract_main_text(
        with_conflicting_columns(pages_df, "text", "words")
    ).collect()
    assert len(rows) == len(expected) + 1 and conflicting_columns_preserved(
        rows, "words"
    )
    assert {row.html: row.text for row in rows} == expected
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_job_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = {}
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"]] = (page["url"], text, len(text))
    rows = queries.extract_page_text(spark, sample_dir).collect()
    assert {row.page_id: row[1:] for row in rows} == expected
