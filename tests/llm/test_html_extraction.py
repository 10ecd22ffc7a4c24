"""Tests for HTML block parsing, LSTM numerics and main-text extraction on held-out pages."""

import html
import re
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.layouts import MENU_HTML, PAGES, ARTICLE_WRAPPERS, ARTICLE_BLOCKS
from twinsight.llm import queries
from twinsight.llm.html_extraction import (
    DEFAULT_SYNTHETIC_PAGES,
    DEFAULT_TRAINING_STEPS,
    extract_main_text,
    extract_texts_locally,
    train_labeller,
)
from twinsight.llm.kernels.block_features import extract_block_features
from twinsight.llm.kernels.html_blocks import parse_leaf_blocks
from twinsight.llm.kernels.lstm import Labeller
from twinsight.llm.page_layouts import generate_synthetic_page


@pytest.fixture(scope="module")
def labeller():
    return train_labeller(
        [f"<p>{corpora.generate_text(9, 5000)}"],
        DEFAULT_SYNTHETIC_PAGES,
        DEFAULT_TRAINING_STEPS,
        seed=0,
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a<b>b</b> \n\t c&nbsp;&amp;&#233;&lt;i&gt;<p>d<br>e",
            ["ab c &é<i>", "d", "e"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no -->yes',
            ["yes"],
        ),
        (
            "<div>a<p hidden>b</p><button>c</button>d</span></div>e < f",
            ["a", "d", "e < f"],
        ),
        ("<ul><li style='display: none'>a<li>b<ul><li>c</ul>d</ul>", ["b", "c", "d"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["spaces", "unseen", "hidden", "lists", "deep"],
)
def test_parses_leaf_blocks(page, blocks):
    assert [block.text for block in parse_leaf_blocks(page)] == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("<p> </p> <li> <td> <svg> </div> <![ <a &# <!-- < > x".split())
    )
)
def test_malformed_html_yields_finite_features(fragments):
    assert np.isfinite(
        extract_block_features([parse_leaf_blocks("".join(fragments))])
    ).all()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = Labeller(
        *(w + rng.normal(0, 0.1, w.shape) for w in Labeller.random(5, 4, 3, rng))
    )
    batch = rng.normal(size=(10, 5)), np.array([3, 0, 6, 1]), rng.integers(2, size=10)
    for name, gradient in model.loss_and_gradient(*batch)[1]._asdict().items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        model_plus, model_minus = (
            model._replace(**{name: getattr(model, name) + d}) for d in (delta, -delta)
        )
        loss_diff = (
            model_plus.loss_and_gradient(*batch)[0]
            - model_minus.loss_and_gradient(*batch)[0]
        )
        assert loss_diff / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4), name


def test_block_features_affect_all_logits_of_own_page_only():
    rng = np.random.default_rng(0)
    model = Labeller.random(5, 8, 3, rng)
    features = rng.normal(size=(9, 5))
    perturbed = features + 5 * (np.arange(9) == 4)[:, None]
    before, after = (
        model.logits(x, np.array([2, 5, 2])) for x in (features, perturbed)
    )
    assert (before != after).tolist() == [False] * 2 + [True] * 5 + [False] * 2


def test_logits_match_reference_lstm():
    rng = np.random.default_rng(1)
    lengths = [4, 0, 1, 7]
    model = Labeller(
        *(w + rng.normal(0, 0.3, w.shape) for w in Labeller.random(5, 6, 3, rng))
    )
    features = rng.normal(size=(sum(lengths), 5))
    expected = []

    def run_lstm(inputs, direction: int):
        hidden = cell = np.zeros(3)
        for x in inputs:
            gates = (
                x @ model.from_input[direction] + hidden @ model.from_state[direction]
            )
            *gate_logits, candidate = np.split(gates + model.gate_bias[direction, 0], 4)
            input_gate, forget_gate, output_gate = 1 / (
                1 + np.exp(np.negative(gate_logits))
            )
            cell = forget_gate * cell + input_gate * np.tanh(candidate)
            yield (hidden := output_gate * np.tanh(cell))

    for page in np.split(features, np.cumsum(lengths)[:-1]):
        inputs = [
            np.maximum(x @ model.embedding + model.embedding_bias, 0) for x in page
        ]
        head_inputs = zip(
            inputs, run_lstm(inputs, 0), list(run_lstm(inputs[::-1], 1))[::-1]
        )
        expected += [
            np.concatenate(parts) @ model.output + model.output_bias[0]
            for parts in head_inputs
        ]
    assert model.logits(features, np.array(lengths)) == pytest.approx(expected)


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_from_hand_written_layouts(labeller, name):
    assert extract_texts_locally([PAGES[name]], labeller) == ["\n".join(ARTICLE_BLOCKS)]


def test_accuracy_on_unseen_layouts(labeller):
    rng = Random(99)
    words = corpora.generate_text(3, 3000).split()
    pages, labels = zip(*(generate_synthetic_page(words, rng) for _ in range(300)))
    logits = labeller.logits(
        extract_block_features(pages), np.array(list(map(len, pages)))
    )
    assert np.mean((logits > 0) == np.concatenate(labels)) > 0.97


def test_handles_edge_case_pages(spark, labeller):
    paragraphs = [f"Paragraph {n} of a very long story." for n in range(4000)]
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav>": "",
        "Just text, without markup.": "Just text, without markup.",
        f"<nav>{MENU_HTML}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>Bye": "\n".join(
            paragraphs
        ),
    }
    rows = [(None, page) for page in expected] * 2
    result_df = extract_main_text(
        corpora.frame(spark, rows, "page_id long, html string"), labeller
    )
    actual = corpora.sort_rows(result_df.select("html", "text").collect())
    assert actual == corpora.sort_rows([*expected.items()] * 2)
    corpora.assert_preserves_columns(result_df)


def extract_article_text(page: str) -> str:
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(block).split()) for block in re.split("<.*?>", article)
    )
    return "\n".join(filter(None, blocks))


def test_main_text_query_extracts_each_article(spark, data_root):
    sf_dir, expected = str(data_root / "sf0.1"), []
    for page in corpora.table(sf_dir, "pages"):
        text = extract_article_text(page["html"])
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(queries.main_text(spark, sf_dir).collect()) == sorted(expected)


def test_main_text_query_handles_misleading_class_names(spark, corpus_dir, tmp_path):
    expected = dict.fromkeys(PAGES.values(), "\n".join(ARTICLE_BLOCKS))
    for index, row in enumerate(corpora.table(corpus_dir, "pages")):
        open_tags, close_tags = (
            ARTICLE_WRAPPERS[index % 3] if index < 75 else ("<article>", "</article>")
        )
        wrapped_html = (
            row["html"]
            .replace("</article>", close_tags)
            .replace("<article>", open_tags)
        )
        expected[wrapped_html] = extract_article_text(row["html"])
    pages = [
        {"page_id": index, "url": "", "html": page}
        for index, page in enumerate(expected)
    ]
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages.parquet")
    actual = sorted(queries.main_text(spark, str(tmp_path)).collect())
    assert [row["text"] for row in actual] == list(expected.values())
