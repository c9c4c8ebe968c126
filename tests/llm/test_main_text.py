"""Tests for main text extraction on pages and layouts not seen during training."""

from __future__ import annotations

import html
import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    create_corpus_df,
    prose,
    collect_sorted_rows,
    read_table_rows,
    make_dirty_docs,
)
from tierhouse.llm import queries
from tierhouse.llm.html_blocks import leaf_blocks
from tierhouse.llm.layouts import SyntheticPage
from tierhouse.llm.lstm import BiLSTM
from tierhouse.llm.main_text import train_block_labeller

ARTICLE = ["Fish & chips", f"{prose(1, 60)}.", "Short one.", f"{prose(2, 45)}."]
BODY = "<h1>Fish &amp; chips</h1>" + "".join(f"<p>{text}" for text in ARTICLE[1:])
SECTIONS = "<h1>Fish &amp; chips</h1>" + "".join(
    f"<section><div><p>{text}</div></section>" for text in ARTICLE[1:]
)
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/us>About us</a></ul>"
READER_COMMENT = f"<b>reader</b><p>{prose(3, 30)}.</p>"

# Synthetic pages containing the same article in different markup styles.
PAGES = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav>
        <div class="cookie-notice">We use cookies to improve this site for you.</div>
        <main><article>{BODY}<div class=ad>Buy more things today.</div></article>
        <section id=comments><h2>Comments</h2><article>{READER_COMMENT}</article></section></main>
        <aside><p>{prose(4, 40)}.</aside><form><label>Your address</label><input></form>
        <footer>&copy; Site</footer>""",
    "named": f"""<body class="has-sidebar"><div id=header>Site</div><div class=menu>{MENU}</div>
        <div class=sidebar><div class=content><p>{prose(4, 40)}.</div></div>
        <div class="post tag-social">{BODY}</div><div class=commentList><div>{READER_COMMENT}</div></div>
        <div style="display: none">Hidden words.</div><div id=footer>All rights reserved.</div>""",
    "opaque": f"""<div class=x1>{MENU}</div><div class=x2>{BODY}</div>
        <div class=x3><h3>Two remarks</h3><div>{READER_COMMENT}</div><div>{READER_COMMENT}</div></div>
        <div class=x4>&copy; Site</div>""",
    "wrapped": f'<div class="sidebar-left"><nav>{MENU}</nav><article>{BODY}</article></div>',
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td>&copy; Site</table>",
    "bare": BODY,
    "sections": f"<nav>{MENU}</nav><main>{SECTIONS}</main><footer>&copy; Site</footer>",
    "one form": f"<form><nav>{MENU}</nav><div id=content>{BODY}</div><footer>Site</footer></form>",
    "long thread": f"<article>{BODY}</article><div class=x1>{f'<div>{READER_COMMENT}</div>' * 80}</div>",
    "half named": f"""<nav>{MENU}</nav><main><div class=x1>{BODY}</div>
        <div class=x2><h3>Remarks</h3><div>{READER_COMMENT}</div><div>{READER_COMMENT}</div></div></main>""",
}


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return train_block_labeller(queries.read_table(spark, sample_dir, "pages"))


def test_query_extracts_article_from_each_page(spark, sample_dir):
    def build_expected_row(page: dict) -> tuple:
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page["page_id"], page["url"], text, len(text)

    expected = sorted(map(build_expected_row, read_table_rows(sample_dir, "pages")))
    assert collect_sorted_rows(queries.html_extraction(spark, sample_dir)) == expected


@pytest.mark.parametrize("style", PAGES)
def test_extracts_article_across_markup_styles(labeller, style):
    assert labeller.extract([PAGES[style]]) == [ARTICLE]


def test_accuracy_on_held_out_layouts(labeller):
    layouts = [SyntheticPage(Random(f"held out {i}")) for i in range(300)]
    extracted = labeller.extract([layout.html for layout in layouts])
    error_count = sum(
        len(set(blocks) ^ layout.article) for blocks, layout in zip(extracted, layouts)
    )
    assert error_count < 0.02 * sum(len(leaf_blocks(layout.html)) for layout in layouts)


def test_block_splitting_and_decoding_match_browser_behaviour():
    page = """<title>T</title><script>"</p>"</script><p>one<br>t<b>w</b>o<!-- no -->
        &lt;&#233;&gt;<p>three</i></div><style>p {}</style><div>four<p>five</div>six"""
    texts = [block.text for block in leaf_blocks(page)]
    assert texts == ["one two <é>", "three", "four", "five", "six"]


# Synthetic, deliberately malformed HTML paired with the expected text blocks.
MALFORMED_PAGES = {
    "unknown section": ("<![foo]><p>a<![ b>c", ["ac"]),
    "endless reference": (f"a &#{'9' * 5000}; &#{'0' * 5000}66;", ["a \ufffd B"]),
    "unclosed tags": ("<p>a" + "<a " * 200_000, ["a"]),
    "unclosed comments": ("<p>a" + "<!-- " * 200_000, ["a"]),
    "unclosed quote": ("<p>a<p class='b>c", ["a"]),
    "brackets in text and values": ("<p title='>' id=x>1 < 2 <3", ["1 < 2 <3"]),
    "self-closing": ("<script src='x'/><svg/>a<SCRIPT>b</Script >c", ["ac"]),
    "empty comment": ("a<!-->b<?php c ?></>d", ["abd"]),
}


@pytest.mark.parametrize("fault", MALFORMED_PAGES)
def test_parses_malformed_html_without_failing_or_hanging(fault):
    page, expected = MALFORMED_PAGES[fault]
    assert [block.text for block in leaf_blocks(page)] == expected


def test_handles_edge_case_and_long_pages(spark, labeller):
    paragraphs = [f"{prose(seed, 30)}." for seed in range(4000)]
    pages = {1: None, 2: "", 3: "<div>" * 5000, 4: "<script>x"}
    pages[5] = "<p>".join(["<article>", *paragraphs])
    blocks_df = make_dirty_docs(create_corpus_df(spark, pages)).select(
        "doc_id", labeller.main_blocks(F.col("text"))
    )
    expected = [(1, []), (2, []), (3, []), (4, []), (5, paragraphs)]
    assert collect_sorted_rows(blocks_df.filter("doc_id IS NOT NULL")) == sorted(
        expected * 2
    )


def test_trains_on_synthetic_layouts_when_table_is_empty(no_documents):
    labeller = train_block_labeller(no_documents.selectExpr("text AS html"))
    assert labeller.extract([PAGES["semantic"], None]) == [ARTICLE, []]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = BiLSTM.untrained(rng, features=5, size=3).weights
    network = BiLSTM(
        {name: values.astype(np.float64) for name, values in initial_weights.items()}
    )
    vectors = rng.normal(size=(9, 5))
    offsets = np.array([0, 2, 2, 8, 9])
    labels = np.array([1, 0, 0, -1, 1, 1, 0, 1, 0])

    def compute_loss() -> float:
        probs = network.predict(vectors, offsets)
        return -(np.log(np.where(labels == 1, probs, 1 - probs)) * (labels >= 0)).mean()

    for name, gradient in network.gradients(vectors, offsets, labels).items():
        baseline_loss = compute_loss()
        delta = 1e-7 * rng.normal(size=gradient.shape)
        network.weights[name] += delta
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        ), name
