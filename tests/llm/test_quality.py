"""Tests for importance resampling: quality filtering and weight-proportional sampling."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_prose,
    read_sample_table,
)
from tests.support import assert_rows
from tickweave.llm import jobs, quality


def generate_low_quality_text(seed: int) -> str:
    """Generate low-quality text: a navigation menu, all caps, symbol spam or a repeated word."""
    words = generate_prose(seed, 200).split()
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        f"w{seed} " * 200,
    ]
    return variants[seed % 4]


@pytest.fixture(scope="module")
def target(spark):
    return documents(spark, [(n, generate_prose(n, 500)) for n in range(5_000, 5_400)])


def test_selection_matches_sample_quality_labels(spark, sample_dir):
    is_kept = {
        row.doc_id: row.kept
        for row in jobs.quality_selection(spark, sample_dir).collect()
    }
    labels = read_sample_table(sample_dir, "labels", "doc_id", "quality")
    confusion_matrix = Counter((label, is_kept[doc_id]) for doc_id, label in labels)
    assert confusion_matrix[1, False] + confusion_matrix[0, True] <= 0.01 * len(labels)


def test_keeps_unseen_and_edge_case_prose_and_drops_low_quality_and_blank_text(
    spark, target
):
    valid = [(n, generate_prose(n, 300), "a") for n in range(100)]
    valid += [row for row in make_edge_case_rows() if len((row[1] or "").split()) >= 30]
    blank = [row for row in make_edge_case_rows() if not (row[1] or "").strip()]
    docs = documents(
        spark,
        valid + blank + [(n, generate_low_quality_text(n)) for n in range(200, 240)],
    )
    selection = quality.resample(docs, target)
    assert_rows(selection.documents(), [(*row, *CONFLICTING_COLUMNS) for row in valid])
    assert_rows(
        selection.report().where("kept").select("doc_id"), [row[:1] for row in valid]
    )
    assert selection.report().where("log_weight IS NULL AND NOT kept").count() == len(
        blank
    )


def test_keeps_all_documents_in_clean_corpus(spark, target):
    docs = documents(spark, [(n, generate_prose(n, 300)) for n in range(400)])
    assert quality.resample(docs, target).documents().count() == 400


def test_samples_k_documents_in_proportion_to_weights(spark):
    docs = documents(spark, [(n, "ab"[n % 2]) for n in range(40_000)])
    report = (
        quality.resample(docs, documents(spark, [(0, "a")] * 150), k=2_000)
        .report()
        .toPandas()
    )
    log_weights = report.groupby(report.doc_id % 2).log_weight.first()
    counts = report.groupby(report.doc_id % 2).kept.sum()
    assert counts.sum() == 2_000 and log_weights[0] > log_weights[1] + 0.2
    assert counts[0] / counts[1] == pytest.approx(
        math.exp(log_weights[0] - log_weights[1]), rel=0.15
    )
    assert report.key[report.kept].min() > report.key[~report.kept].max()


def test_ngram_counts_include_every_token(spark):
    counts = quality.count_ngrams(
        documents(spark, [(1, "a, b " * 700_000), (2, None), (3, "c")])
    )
    assert np.sum(counts) == 3 * (3 * 700_000 + 1)


def test_empty_target_keeps_non_blank_rows_and_empty_input_returns_no_rows(
    spark, target
):
    empty_df = documents(spark, [])
    non_blank = [
        (*row, *CONFLICTING_COLUMNS)
        for row in make_edge_case_rows()
        if (row[1] or "").strip()
    ]
    assert_rows(
        quality.resample(documents(spark, make_edge_case_rows()), empty_df).documents(),
        non_blank,
    )
    assert quality.resample(empty_df, target).documents().isEmpty()
