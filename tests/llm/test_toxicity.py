"""Tests for the toxicity RNN: gradients, and accuracy on held-out and synthetic examples."""

import os
import random

import numpy as np
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_prose,
    read_sample_table,
)
from tests.support import assert_rows, get_physical_plan, collect_rows
from tickweave.llm import jobs, recurrent, toxicity

# Made-up words used as placeholders for real insults.
INSULTS = ["grobnik", "zwurfle", "plüngst"]


def generate_toxic_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = generate_prose(seed, n_words).split()
    words.insert(rng.randrange(n_words), rng.choice(INSULTS))
    return " ".join(words)


def fit(spark, rows, labels):
    labels = spark.createDataFrame(labels, "doc_id long, label int")
    return toxicity.fit_toxicity(documents(spark, rows), labels)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_prose(n, 60) if n % 5 else generate_toxic_text(n, 60))
        for n in range(500)
    ]
    near_duplicates = [
        (n, f"{generate_toxic_text(7, 200)} harmless number{n}")
        for n in range(600, 700)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(500)] + [
        (n, 1) for n, _ in near_duplicates
    ]
    edge_case_labels = [
        (None, 1),
        (1_000, 1),
        (1_001, 0),
        (1_003, None),
        (1_006, 0),
        (9_999, 1),
        (0, 1),
    ]
    return fit(
        spark, rows + near_duplicates + make_edge_case_rows(), labels + edge_case_labels
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = recurrent.init_weights(2, rng)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in initial_weights.items()
    }
    trigrams = np.array([0, 1, 1, 2, 0])
    offsets = np.array([0, 2, 3, 5])
    vocab = recurrent.Vocabulary(
        np.array([0, 1, 1]), trigrams, offsets, rng.random((3, 2))
    )
    windows = np.array([[0, 1, 2, -1], [2, 2, 0, 1]])
    labels = np.array([1, 0])

    def compute_loss() -> float:
        return np.logaddexp(
            0, (1 - 2 * labels) * recurrent.compute_logits(weights, vocab, windows)
        ).mean()

    for name, grad in recurrent.compute_gradients(
        weights, vocab, windows, labels, np.ones(3)
    ).items():
        for i in range(min(grad.size, 12 if name in ("words", "trigrams") else 500)):
            base_loss = compute_loss()
            weights[name].flat[i] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grad.flat[i], abs=1e-5
            )
            weights[name].flat[i] -= 1e-7


def test_detects_single_insult_regardless_of_position_and_text_length(model):
    words = generate_prose(900, 100).split()
    texts = [" ".join([*words[:i], "Grobnik!", *words[i:]]) for i in range(101)]
    texts += [f"{generate_prose(901, 60_000)} “PLÜNGST”", "you zwurfle"]
    assert min(model.score_texts([text.encode() for text in texts]).to_pylist()) > 0.5


def test_clean_texts_score_low_despite_sharing_words_with_toxic_duplicates(model):
    texts = [generate_prose(902, 60_000), f"{generate_prose(903, 20)} harmless"]
    texts += [generate_prose(n, 80) for n in range(2_000, 2_100)]
    assert max(model.score_texts([text.encode() for text in texts]).to_pylist()) < 0.3


def test_scores_and_preserves_edge_case_rows_without_shuffle(spark, model):
    docs = documents(spark, [*make_edge_case_rows(), (1, generate_toxic_text(904, 50))])
    scores = collect_rows(docs.select("text", model.score()))
    assert {
        score for text, score in scores if not (text or "").strip("?! \t\r\n\v\f")
    } == {0.0}
    filtered_df = toxicity.drop_toxic(docs, model, 0.3)
    assert get_physical_plan(filtered_df).count("Exchange") == get_physical_plan(
        docs
    ).count("Exchange")
    assert_rows(
        filtered_df, [(*row, *CONFLICTING_COLUMNS) for row in make_edge_case_rows()]
    )
    assert toxicity.drop_toxic(documents(spark, []), model, 0.3).isEmpty()
    assert model.score_texts([b"", b"?"]).to_pylist() == [0.0, 0.0]


@pytest.mark.parametrize("labels, score", [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    constant_model = fit(spark, [(1, "some words")], labels)
    assert constant_model.score_texts([b"other words"])[0].as_py() == pytest.approx(
        score, abs=1e-4
    )


def test_classifies_held_out_documents_accurately(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = jobs.toxicity_scores(spark, data_dir).toPandas()
    assert len(scores) == 10_000 and (scores.predicted == (scores.score >= 0.3)).all()
    labels = scores.doc_id.map(
        dict(read_sample_table(data_dir, "labels", "doc_id", "toxic"))
    )
    toxic, clean = (scores[scores.held_out & (labels == value)] for value in (1, 0))
    assert (toxic.score.to_numpy()[:, None] > clean.score.to_numpy()).mean() > 0.95
    assert toxic.predicted.mean() > 0.85 and clean.predicted.mean() < 0.015
