"""Tests for tokenization, hashing, prefix sums, sampling and tiled pairwise comparison."""

import random
import re
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpus import documents, reference_connected_components
from tests.support import assert_rows, collect_rows
from tickweave.llm import text
from tickweave.llm.frames import labelled_sample, with_exclusive_prefix_sums
from tickweave.llm.tiles import link_within_groups, merge_labels


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.text("ab é.\n\0", max_size=40).map(str.encode), min_size=1))
def test_tokens_match_regex_and_hashes_match_only_for_equal_tokens(texts):
    tokens = text.split(texts, text.WORDS_AND_MARKS)
    expected = [re.findall(rb"[ab\x80-\xff]+|[.\0]+", raw) for raw in texts]
    actual = [
        tokens.data[start : start + length]
        for start, length in zip(tokens.starts, tokens.lengths)
    ]
    assert actual == sum(expected, []) and tokens.counts().tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(actual))
        == len(set(tokens.hashes()))
        == len(set(zip(actual, tokens.hashes())))
    )


def test_every_byte_of_a_long_word_changes_its_hash():
    words = [b"a" * position + b"b" + b"a" * (99 - position) for position in range(100)]
    assert len(set(text.split(words, text.AT_SPACES).hashes())) == 100


def test_prefix_sums_carry_across_range_partitions_of_hot_key(spark, many_partitions):
    df = spark.range(300).select("id", (col("id") < 280).alias("is_hot"))
    result_df = with_exclusive_prefix_sums(
        df, ["is_hot"], ["id"], {"before": col("id")}
    )
    ids_per_key = range(280), range(280, 300)
    expected = [
        pair for ids in ids_per_key for pair in zip(ids, accumulate(ids, initial=0))
    ]
    assert_rows(result_df.select("id", "before"), expected)


def test_labelled_sample_respects_limit_with_duplicate_ids(spark):
    docs = documents(spark, [(n % 10, "text") for n in range(100)] + [(None, "text")])
    labels = docs.select("doc_id", lit(1).alias("label"))
    assert labelled_sample(docs, labels, 4).count() == 4


@pytest.mark.parametrize("dense_share", [0.0, 0.8])
def test_tiling_preserves_connected_components_of_group_split_across_tasks(
    spark, dense_share
):
    rng = random.Random(4)
    positions = {
        node: 0 if rng.random() < dense_share else rng.randrange(400)
        for node in range(200)
    }

    def link_nearby_nodes(rows, labels):
        assert len(rows) < 70
        tile_positions = rows["place"].to_numpy()
        return merge_labels(
            labels, *np.nonzero(abs(tile_positions[:, None] - tile_positions) <= 2)
        )

    members_df = (
        spark.range(200).select(lit(7), "id", lit(1)).toDF("group", "node", "load")
    )
    payload_df = spark.createDataFrame(list(positions.items()), "node long, place long")
    edges = collect_rows(
        link_within_groups(
            members_df, payload_df, link_nearby_nodes, block_load=10, tile_load=20
        )
    )
    expected_edges = [
        (a, b)
        for a, b in combinations(positions, 2)
        if abs(positions[a] - positions[b]) <= 2
    ]
    assert reference_connected_components(
        positions, edges
    ) == reference_connected_components(positions, expected_edges)
