"""Tests for HTML parsing, the BiLSTM and extraction on unseen layouts. All pages are synthetic."""

from unittest.mock import patch

import numpy as np
import pytest

from millrace.llm import html_examples, html_extraction
from millrace.llm.bilstm import BiLstm
from millrace.llm.html_extraction import features
from millrace.llm.html_leaves import leaves
from millrace.sources.tables import read_table
from tests.llm.samples import generate_prose
from tests.support import collect_rows

FIRST = generate_prose(1, 20)
SECOND = generate_prose(2, 15)
OTHER = generate_prose(3, 18)
LINKS = (
    "<a href=/>Home</a> | <a href=/news>Latest news</a> | <a href=/about>About us</a>"
)
LAYOUTS = [
    f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><h1>Title</h1><p>{FIRST}</p>
    <aside><p>{OTHER}</p></aside><p>{SECOND}</p></article><section id="comments"><h2>Comments</h2>
    <article><p>{OTHER}</p></article></section></main><footer><p>{OTHER}</p></footer>""",
    f"""<body class="has-sidebar"><div id="cookieBanner">{OTHER}</div>
    <div class="navbar">{LINKS}</div><div class="post"><h1>Title</h1><div class="entry-content">
    <p>{FIRST}<div class="ad-slot">{OTHER}</div><p>{SECOND}</div></div>
    <div class="sidebar"><p>{OTHER}</div><form><p>{OTHER}</form>""",
    f"""<table><tr><td>{LINKS}<td><h1>Title</h1><p>{FIRST}<p>{SECOND}</table>
    <div>Copyright © 2019 All rights reserved</div>""",
    f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>",
    f"<form><nav>{LINKS}</nav><div id=story><h1>Title</h1>{FIRST}<br>{SECOND}</div></form>",
    f"""<div class="x1">{LINKS}</div><div class="x2">{OTHER}</div><div class="x3"><h1>Title</h1>
    <p>{FIRST}<p>{SECOND}</div><div class="x4"><div><b>Ann</b><p>{OTHER}</div></div>""",
]


@pytest.fixture(scope="module")
def labeller(spark, small_tables):
    return html_extraction.train_labeller(read_table(spark, small_tables, "pages"))


def test_parses_visible_blocks_and_decodes_entities():
    blocks = leaves(
        """<title>t</title><style>p{}</style><script>var a = "</p>";</script><!-- <p>c --><![x]>
        <p> A &amp;lt;\n<b>bo</b>ld&nbsp;&#233; <svg><title>icon</title></svg>end
        <p hidden>no<p><b>open<br><ul class="Main-menu"><li><a>one</a><li>two</ul></div>1 < 2"""
    )
    assert [leaf.text for leaf in blocks] == [
        "A &lt; bold é end",
        "open",
        "one",
        "two",
        "1 < 2",
    ]
    assert (
        blocks[2].path == {"ul", ".main", ".menu", "li", "a"}
        and blocks[2].link_share == 1
    )


@pytest.mark.parametrize("cut", ["<a href='", "<!-- x", "<script>y", "<", "</"])
def test_handles_truncated_markup(cut):
    blocks = leaves(
        f"""<P title="a > b"><A HREF=/x/>one</A><svg/><!--><br/>two {cut * 50_000}"""
    )
    assert [leaf.text.rstrip("< ") for leaf in blocks] == ["one", "two"] and blocks[
        0
    ].link_share == 1


def test_gradients_match_finite_differences():
    pages, labels = zip(
        *(
            html_examples.generate_synthetic_page([FIRST, SECOND], seed)
            for seed in range(3)
        )
    )
    sequences, labels, model = (
        list(map(features, pages)),
        np.concatenate(labels),
        BiLstm(),
    )
    sample_normal = np.random.default_rng(0).normal
    model.weights = {
        name: sample_normal(0, 0.3, weight.shape)
        for name, weight in model.weights.items()
    }

    def compute_loss() -> float:
        probabilities = model.probabilities(sequences)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, (row_indices, gradient) in model.gradients(sequences, labels).items():
        perturbation = 1e-7 * sample_normal(size=gradient.shape)
        baseline_loss = compute_loss()
        model.weights[name][row_indices] += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        model.weights[name][row_indices] -= perturbation


def test_training_uses_all_blocks_of_sampled_page_without_truncation(documents):
    lengths = [5] * 50 + [400] + [5] * 50 + [300]
    html = "<article>" + "".join(
        f"<p>{generate_prose(n, length)}" for n, length in enumerate(lengths)
    )
    pages = documents([(1, "u", html)], "page_id long, url string, html string")
    with patch.object(BiLstm, "fit") as mock_fit:
        html_extraction.train_labeller(pages, updates=1)
    page_features, labels = mock_fit.call_args.args[0][0]
    assert page_features.words.sizes.tolist() == lengths
    assert labels == [html_examples.MAIN] * len(lengths)


def test_prediction_depends_on_preceding_and_following_blocks(labeller):
    def score_middle_block(prev_tag: str, next_tag: str) -> float:
        blocks = leaves(
            f"<{prev_tag}>x</{prev_tag}><div>{FIRST}</div><{next_tag}>x</{next_tag}>"
        )
        return labeller.probabilities([features(blocks)])[1]

    assert (
        score_middle_block("main", "nav")
        != score_middle_block("nav", "nav")
        != score_middle_block("nav", "main")
    )


@pytest.mark.parametrize(
    "html", LAYOUTS, ids="tags names table bare form nameless".split()
)
def test_extracts_article_from_unseen_layouts(labeller, html):
    assert html_extraction.predict_main_texts([html], labeller) == [
        f"Title\n{FIRST}\n{SECOND}"
    ]


def test_accuracy_on_held_out_layouts(labeller):
    texts = [generate_prose(seed, 1 + seed % 40) for seed in range(200)]
    pages, labels = zip(
        *(html_examples.generate_synthetic_page(texts, 10**6 + n) for n in range(300))
    )
    predictions = labeller.probabilities(list(map(features, pages))) >= 0.5
    assert (predictions == np.concatenate(labels)).mean() > 0.98


def test_extracts_exact_article_text_from_held_out_pages(
    spark, medium_tables, labeller
):
    pages = read_table(spark, medium_tables, "pages")
    expected = [
        (
            page_id,
            "\n".join(leaf.text for leaf in leaves(html) if "article" in leaf.path),
        )
        for page_id, _, html in collect_rows(pages)
    ]
    extracted = html_extraction.extract_main_text(pages, labeller)
    assert collect_rows(extracted.select("page_id", "text")) == expected


def test_handles_edge_case_rows(documents, labeller):
    long_page = "<div>" * 5000 + "<article>" + f"<p>{FIRST}" * 5000 + "<p>Last 😀 line."
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<nav><a>x"), (3, "u", "<nav><a>x")]
    pages = documents(
        [*rows, (None, "u", long_page)], "page_id long, url string, html string"
    )
    long_text = f"{FIRST}\n" * 5000 + "Last 😀 line."
    assert collect_rows(html_extraction.extract_main_text(pages, labeller)) == [
        *((page_id, url, "", 0) for page_id, url, _ in rows),
        (None, "u", long_text, len(long_text)),
    ]
