"""Test near-duplicate text detection against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    reference_connected_components,
    make_edge_case_rows,
    generate_prose,
    read_sample_table,
)
from tests.support import assert_rows
from tickweave.llm import jobs, minhash


def reference_duplicate_groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            (
                doc_id,
                {b" ".join(words[start : start + shingle_size]) for start in starts},
            )
        )
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(candidates, 2)
        if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    component_ids = reference_connected_components(
        [doc_id for doc_id, _ in shingle_sets], edges
    )
    return [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def make_numbered_text(prefix: str, numbers: range) -> str:
    return " ".join(f"{prefix}{n}" for n in numbers)


def make_near_duplicate_texts(shingle_size: int) -> list[str]:
    rng = random.Random(shingle_size)

    def make_edited_text(n_edits: int) -> str:
        words = make_numbered_text("e", range(50 * shingle_size)).split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"x{rng.random()}"
        return " ".join(words)

    boilerplate_texts = [
        f"{make_numbered_text('p', range(70))} {make_numbered_text(f'own{n}-', range(14))}"
        for n in range(200)
    ]
    return [
        # One pair exactly at the similarity threshold, and one a single shingle below it
        *(
            make_numbered_text("t", range(n_shingles + shingle_size - 1))
            for n_shingles in (80, 100)
        ),
        *(
            make_numbered_text("u", range(n_shingles + shingle_size - 1))
            for n_shingles in (79, 100)
        ),
        # A transitive chain of near-duplicates whose endpoints share no shingles
        *(
            make_numbered_text("c", range(start, start + 100))
            for start in range(0, 300, 10)
        ),
        # A large near-duplicate group with borderline members, and a group of exact duplicates
        *(make_edited_text(n % 8) for n in range(300)),
        *["The SAME  words\nagain", "the same words again"] * 50,
        # Many texts with shared boilerplate, including two near-duplicate pairs
        *boilerplate_texts,
        *(f"{text} more" for text in boilerplate_texts[:2]),
        *("É", "é", "a b", "b a", "a a a a a a a", "a a a a a a"),
    ]


@pytest.mark.parametrize("width, crowd_size", [(2, 8192), (5, 8192), (2, 2), (5, 40)])
def test_synthetic_duplicates_and_edge_cases_match_brute_force(
    spark, width, crowd_size
):
    texts = make_near_duplicate_texts(width)
    rows = [
        *zip(random.Random(0).sample(range(1_000), len(texts)), texts),
        *make_edge_case_rows(),
    ]
    rows += [(2_000, generate_prose(8, 50)), (2_001, generate_prose(8, 50))]
    rows += [(2_001, generate_prose(9, 50)), (2_002, generate_prose(9, 51))]
    config = minhash.SimilarityConfig(width, crowd_size=crowd_size)
    result_df = minhash.near_duplicates(documents(spark, rows), config)
    assert_rows(result_df, reference_duplicate_groups(rows, width))


def test_shared_boilerplate_causes_no_bucket_skew_or_missed_pairs(spark, monkeypatch):
    max_bucket_sizes = []
    original_link = minhash.link_within_groups

    def record_bucket_size_and_link(members_df, *args, **kwargs):
        max_bucket_sizes.append(
            members_df.groupBy("group").count().agg(F.max("count")).first()[0]
        )
        return original_link(members_df, *args, **kwargs)

    monkeypatch.setattr(minhash, "link_within_groups", record_bucket_size_and_link)
    boilerplate = make_numbered_text("p", range(55))
    rows = [
        (n, f"{boilerplate} {make_numbered_text(f'{n}-', range(45))}")
        for n in range(5_000)
    ]
    rows += [
        (5_000 + n, f"{boilerplate} {make_numbered_text(f'{n}-', range(26))}")
        for n in range(20)
    ]
    result_df = minhash.near_duplicates(
        documents(spark, rows), minhash.SimilarityConfig(2, crowd_size=20)
    )
    expected = [(5_000 + n, n) for n in range(20)]
    assert_rows(result_df.filter("NOT kept").select("doc_id", "component_id"), expected)
    assert max(max_bucket_sizes) < 30


def test_sample_duplicates_match_brute_force(spark, sample_dir):
    rows = read_sample_table(sample_dir, "documents", "doc_id", "text")
    assert_rows(
        jobs.text_duplicates(spark, sample_dir), reference_duplicate_groups(rows, 2)
    )


@pytest.mark.parametrize(
    "rate, least, most", [(0.8, 300, 300), (0.5, 0, 0), (0.65, 30, 270)]
)
def test_posterior_filter_prunes_dissimilar_pairs_and_keeps_pairs_at_threshold(
    rate, least, most
):
    rng = np.random.default_rng(0)
    base_signatures, noise = rng.integers(
        256, size=(2, 300, minhash.HASHES), dtype=np.uint8
    )
    signatures = np.vstack(
        [
            base_signatures,
            np.where(rng.random(base_signatures.shape) < rate, base_signatures, noise),
        ]
    )
    min_matches = minhash.SimilarityConfig().least_matches()
    left, right = minhash.filter_candidate_pairs(
        signatures, np.arange(600), min_matches
    )
    assert least <= len(left) <= most and (right == left + 300).all()


def test_higher_miss_probability_prunes_earlier():
    conservative, aggressive = (
        minhash.SimilarityConfig(miss_probability=p).least_matches()
        for p in (1e-9, 0.01)
    )
    assert all(low < high for low, high in zip(conservative, aggressive))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = make_edge_case_rows()
    deduplicated_df = minhash.drop_near_duplicates(documents(spark, rows + rows[3:4]))
    assert_rows(
        deduplicated_df,
        [(*row, *CONFLICTING_COLUMNS) for row in rows if row[0] != 1_009],
    )


def test_empty_input_returns_no_rows(spark):
    assert minhash.drop_near_duplicates(documents(spark, [])).isEmpty()
