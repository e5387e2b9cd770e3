"""Tests for sequence packing: token preservation, padding overhead and step balancing."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_token_ids,
    generate_prose,
    read_sample_table,
)
from tests.support import assert_rows
from tickweave.llm import jobs, packing
from tickweave.llm.tokenizing import get_tokenizer_path

VOCABULARY = "byte_bpe_50k.json"
TIERS = st.sampled_from([(64,), (8, 64), (16, 32, 64)])


def window_lengths(pieces: list) -> list[int]:
    """Return the unpadded length of each window, asserting that its pieces are contiguous."""
    windows = defaultdict(list)
    for piece in pieces:
        windows[piece.sequence_id].append((piece.offset, piece.length, piece.tier))
    for window_pieces in windows.values():
        offsets, lengths, tiers = zip(*sorted(window_pieces))
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert min(lengths) > 0 and sum(lengths) <= tiers[0] <= 1024
    return [
        sum(length for _, length, _ in window_pieces)
        for window_pieces in windows.values()
    ]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 64)), TIERS, st.integers(0, 3))
def test_places_each_token_once_with_at_most_one_underfilled_window(
    lengths, tiers, slack
):
    windows = packing.plan_windows(lengths, tiers, slack)
    placed = [
        (piece.chunk, piece.skipped + n)
        for window in windows
        for piece in window.pieces
        for n in range(piece.length)
    ]
    assert sorted(placed) == [
        (chunk, n) for chunk, size in enumerate(lengths) for n in range(size)
    ]
    assert all(
        w.tier - sum(piece.length for piece in w.pieces) == w.gap >= 0 for w in windows
    )
    assert sum(window.gap > slack * (window.tier == 64) for window in windows) <= 1


def test_fills_long_window_from_shorter_tier_without_splitting():
    windows = packing.plan_windows([50, 14, 20, 12, 9, 7], (16, 32, 64), slack=0)
    lengths = [
        (window.tier, [piece.length for piece in window.pieces]) for window in windows
    ]
    assert lengths == [(64, [50, 14]), (32, [20, 12]), (16, [9, 7])]


def test_windows_in_step_have_same_length_and_similar_cost():
    rng = random.Random(0)
    lengths = [int(1024 ** rng.random()) for _ in range(4_000)]
    steps = list(
        packing.balance_steps(packing.plan_windows(lengths, (256, 1024), 4), 8_192)
    )
    assert all(len({window.tier for window in step}) == 1 for step in steps)
    assert sum(len(step) * step[0].tier != 8_192 for step in steps) <= 2
    costs = [[window.attention_cost() for window in step] for step in steps]
    assert sum(map(sum, costs)) > 0.98 * sum(max(step) * len(step) for step in costs)


def test_packs_all_sample_tokens_with_little_padding(spark, sample_dir):
    doc_ids, texts = zip(*read_sample_table(sample_dir, "documents", "doc_id", "text"))
    ids = dict(zip(doc_ids, reference_token_ids(VOCABULARY, texts, 0)))
    n_packed = Counter()
    pieces = sorted(jobs.packed_windows(spark, sample_dir).collect())
    for piece in pieces:
        expected_ids = np.array(
            ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.doc_tokens) == (
            n_packed[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids.tobytes())
        n_packed[piece.doc_id] += piece.length
    assert n_packed == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    padding = sum(
        1024 - size for size in window_lengths(pieces) if size.bit_count() > 1
    )
    assert padding < 0.005 * n_packed.total()


def test_packs_edge_case_and_duplicate_rows_across_pools(spark):
    rows = make_edge_case_rows() + [(5, generate_prose(5, 100))] * 200
    docs = documents(spark, rows)
    tokenizer_path = get_tokenizer_path(VOCABULARY)
    pieces = packing.pack_documents(
        docs, tokenizer_path, 0, pool_bytes=50_000
    ).collect()
    window_lengths(pieces)
    packed = Counter(
        (piece.doc_id, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    )
    ids = reference_token_ids(VOCABULARY, [row[1] for row in rows], 0)
    expected = [
        (row[0], *token)
        for row, tokens in zip(rows, ids)
        for token in enumerate(tokens)
    ]
    assert packed == Counter(expected)
    assert len({piece.sequence_id >> 32 for piece in pieces if piece.doc_id == 5}) > 5


def test_result_is_independent_of_input_partitioning(spark):
    rows = [(n, generate_prose(n, 7 * n)) for n in range(60)]
    first, second = (jobs.pack_for_training(documents(spark, rows, n)) for n in (1, 5))
    assert_rows(first, second)


def test_empty_input_returns_no_pieces(spark):
    assert jobs.pack_for_training(documents(spark, [])).isEmpty()
