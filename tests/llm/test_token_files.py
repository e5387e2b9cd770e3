"""Exact round-trip tests for tokenization, Elias-Fano encoding and token files."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_token_ids,
    generate_prose,
    read_sample_table,
)
from tests.support import assert_rows, collect_rows
from tickweave.llm import elias_fano, jobs, text, token_files
from tickweave.llm.tokenizing import Encoder, broadcast_encoder, get_tokenizer_path

VOCABULARY = "word_bpe_49k.json"
MAX_VALUES = st.sampled_from([0, 5, 10_000, 2**64 - 1])
EDGE_CASE_STRINGS = [
    *"aZ7  .,\n\t'sİΣé漢\x85\N{NO-BREAK SPACE}\N{COMBINING TILDE}",
    "<|endoftext|>",
]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=200, deadline=None, derandomize=True)
@given(MAX_VALUES.flatmap(lambda max_value: st.lists(st.integers(0, max_value))))
def test_elias_fano_round_trips_sorted_integers(numbers):
    values = np.sort(np.array(numbers * 9, np.uint64))
    encoded = elias_fano.EliasFano(b"..." + elias_fano.encode(values), offset=3)
    assert (
        encoded.select(np.arange(len(encoded))[::-1]).tolist() == values[::-1].tolist()
    )


def test_elias_fano_uses_near_optimal_space_and_checks_bounds():
    values = np.cumsum(np.random.default_rng(0).integers(1, 2_000, 50_000))
    data = elias_fano.encode(values)
    assert 8 * len(data) / len(values) < np.log2(values[-1] / len(values)) + 2.6
    with pytest.raises(IndexError):
        elias_fano.EliasFano(data).select(np.array([50_000]))


@pytest.mark.parametrize("vocabulary", [VOCABULARY, "byte_bpe_50k.json"])
@pytest.mark.parametrize("memory", [3, 1 << 16])
def test_per_word_encoding_matches_full_text_encoding(spark, vocabulary, memory):
    rng = np.random.default_rng(1)
    texts = [
        "".join(rng.choice(EDGE_CASE_STRINGS, rng.integers(30))) for _ in range(5_000)
    ]
    texts += [
        "a" * size + suffix for size in range(30) for suffix in ("", "b", "c", "\0")
    ]
    encoder = broadcast_encoder(
        spark, get_tokenizer_path(vocabulary), end_id=2, remembered_words=memory
    )()
    for batch in (texts, texts[::-1], [""]):
        ids, offsets = encoder.encode([doc.encode() for doc in batch])
        actual = [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])]
        assert actual == reference_token_ids(vocabulary, batch, 2)


def test_encodes_full_text_when_tokenizer_merges_across_words():
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")]))
    ids, _ = Encoder(tokenizer.to_str(), 70_000, remembered_words=8).encode([b"e e"])
    assert ids.tolist() == [2, 0, 70_000]


def test_sample_export_matches_reference_token_ids(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(read_sample_table(sample_dir, "documents", "doc_id", "text"))
    )
    ids = reference_token_ids(VOCABULARY, texts, 2)
    sizes = list(map(len, ids))
    checksums = [zlib.crc32(as_bytes(tokens)) for tokens in ids]
    expected = list(zip(doc_ids, accumulate(sizes, initial=0), sizes, checksums))
    assert_rows(jobs.token_export(spark, sample_dir), expected)


def test_edge_case_rows_round_trip_across_shards_ignoring_orphaned_files(
    spark, tmp_path, monkeypatch, many_partitions
):
    monkeypatch.setattr(text, "SLICE_BYTES", 2_000)
    rows = [
        *make_edge_case_rows(),
        *[(7 * n, generate_prose(n, 90)) for n in range(120)],
    ]
    output_dir = f"{tmp_path}/ids"
    docs = documents(spark, rows)
    tokenizer_path = get_tokenizer_path(VOCABULARY)
    manifest = token_files.write_token_files(
        docs, output_dir, tokenizer_path, 2, shard_tokens=800
    )
    assert manifest.count() > 16
    (tmp_path / "ids" / "shards" / "lost.ids").write_bytes(
        b"made-up remains of a failed attempt"
    )

    actual = collect_rows(
        token_files.read_token_files(spark, output_dir).orderBy("start")
    )
    doc_ids, starts, sizes, ids = map(list, zip(*actual))
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert starts == list(accumulate(sizes[:-1], initial=0))
    expected = map(
        as_bytes, reference_token_ids(VOCABULARY, [row[1] for row in rows], 2)
    )
    assert_rows(list(zip(doc_ids, ids)), list(zip([row[0] for row in rows], expected)))

    entry = max(manifest.collect(), key=lambda shard: shard.n_docs)
    (third_doc,) = (
        token_files.ShardReader(output_dir, entry.name)
        .read(2, 3, entry.start)
        .to_pylist()
    )
    assert tuple(third_doc.values()) == actual[starts.index(entry.start) + 2]


def test_empty_input_writes_empty_corpus_that_cannot_be_overwritten(spark, tmp_path):
    output_dir = f"{tmp_path}/ids"
    token_files.write_token_files(
        documents(spark, []), output_dir, get_tokenizer_path(VOCABULARY), 2
    )
    assert token_files.read_token_files(spark, output_dir).isEmpty()
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            documents(spark, []), output_dir, get_tokenizer_path(VOCABULARY), 2
        )
