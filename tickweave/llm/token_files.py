"""Store a corpus as binary token id files that a trainer can memory-map.

==================  ==========================================================================
``shards/*.ids``    Token ids of consecutive documents, little-endian, stored contiguously
``shards/*.idx``    Magic, bytes per id (u8) and first ``doc_id`` (i64); then the Elias-Fano
                    encoded document offsets and ``doc_id`` values relative to the first
``manifest``        Parquet: each shard's name, counts and starting token offset
==================  ==========================================================================

Each task attempt writes to unique file names, and only shards that Spark commits to the manifest
belong to the corpus. A failed or speculative task therefore cannot corrupt it.
"""

import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from tickweave.llm import elias_fano, text
from tickweave.llm.frames import with_exclusive_prefix_sums
from tickweave.llm.tokenizing import Encoder, broadcast_encoder
from tickweave.plans.workspace import pin
from tickweave.sources.files import exists

_MAGIC = b"TWEF1"
_HEADER = "<5sBq"
_SHARD_DOCUMENTS = 1 << 18
_READ_TOKENS = 1 << 21
_SHARD_SCHEMA = "name string, n_docs long, n_tokens long, index_bytes long"


def write_token_files(
    docs: DataFrame,
    corpus_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 28,
) -> DataFrame:
    """Write each text's token ids and ``end_id`` in ascending ``doc_id`` order; return the manifest.

    ``corpus_dir`` must be a new absolute path or URI accessible to all executors. A shard is closed
    soon after it reaches ``shard_tokens`` tokens.

    - A null or empty text is written as just ``end_id``. Texts are never truncated or split.
    - Rows with a null ``doc_id`` come first. Rows with duplicate ids are all written, ordered by
      text hash.
    - Empty input produces an empty manifest. Other columns are not written.
    """
    if exists(docs.sparkSession, f"{corpus_dir}/manifest"):
        raise FileExistsError(f"{corpus_dir} already holds a corpus")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = text.split_batches(batches)
        for first in pending:
            yield _write_shard(
                chain([first], pending), get_encoder(), corpus_dir, shard_tokens
            )

    sort_keys = ["doc_id", xxhash64("text")]
    shards = pin(
        docs.select(col("doc_id").cast("long"), text.text_to_bytes())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _SHARD_SCHEMA)
        .withColumn("order", monotonically_increasing_id())
    )
    manifest = with_exclusive_prefix_sums(
        shards, [], ["order"], {"start": col("n_tokens")}
    )
    manifest.drop("order").write.parquet(f"{corpus_dir}/manifest")
    return read_manifest(docs.sparkSession, corpus_dir)


def _resolve_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow filesystem and path for use inside a task."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    corpus_dir: str,
    shard_tokens: int,
) -> pa.RecordBatch:
    """Write rows from ``batches`` until one shard is full, and return its metadata."""
    fs, shard_dir = _resolve_path(f"{corpus_dir}/shards")
    fs.create_dir(shard_dir)
    name = uuid.uuid4().hex
    offset_chunks = [[0]]
    doc_id_chunks = []
    n_docs = 0
    n_tokens = 0
    with fs.open_output_stream(f"{shard_dir}/{name}.ids") as stream:
        for batch in batches:
            token_ids, offsets = encoder.encode(batch["text"].to_pylist())
            stream.write(token_ids.tobytes())
            offset_chunks.append(n_tokens + offsets[1:])
            doc_id_chunks.append(batch["doc_id"].drop_null().to_numpy().copy())
            n_docs, n_tokens = n_docs + len(batch), n_tokens + len(token_ids)
            if n_tokens >= shard_tokens or n_docs >= _SHARD_DOCUMENTS:
                break

    doc_ids = np.concatenate(doc_id_chunks)
    first_id = doc_ids[0] if len(doc_ids) else 0
    index = (
        struct.pack(_HEADER, _MAGIC, encoder.dtype.itemsize, first_id)
        + elias_fano.encode(np.concatenate(offset_chunks))
        + elias_fano.encode((doc_ids - first_id).view(np.uint64))
    )
    with fs.open_output_stream(f"{shard_dir}/{name}.idx") as stream:
        stream.write(index)
    return pa.record_batch(
        {
            "name": [name],
            "n_docs": [n_docs],
            "n_tokens": [n_tokens],
            "index_bytes": [len(index)],
        }
    )


class ShardReader:
    """Random-access reader for the documents in one shard."""

    def __init__(self, corpus_dir: str, name: str):
        self._files, self._path = _resolve_path(f"{corpus_dir}/shards/{name}")
        with self._files.open_input_stream(f"{self._path}.idx") as stream:
            index = stream.read()
        magic, self._id_bytes, self._first_id = struct.unpack_from(_HEADER, index)
        if magic != _MAGIC:
            raise ValueError(f"{self._path}.idx is not a token index")
        self.boundaries = elias_fano.EliasFano(index, struct.calcsize(_HEADER))
        self._doc_ids = elias_fano.EliasFano(index, self.boundaries.end)

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def read(self, first: int, stop: int, token_offset: int = 0) -> pa.RecordBatch:
        """Read the documents at positions ``[first, stop)`` in the ``read_token_files`` schema."""
        offsets = self.boundaries.select(np.arange(first, stop + 1)).astype(np.int64)
        start_byte, end_byte = (offsets[[0, -1]] * self._id_bytes).tolist()
        with self._files.open_input_file(f"{self._path}.ids") as stream:
            data = stream.read_at(end_byte - start_byte, start_byte)
        if len(data) != end_byte - start_byte:
            raise ValueError(f"{self._path}.ids is shorter than its index says")
        token_ids = np.frombuffer(data, f"<u{self._id_bytes}").astype("<u4")

        positions = np.arange(first, stop) - (len(self) - len(self._doc_ids))
        doc_ids = (
            self._doc_ids.select(positions[positions >= 0]).view(np.int64)
            + self._first_id
        )
        null_doc_ids = pa.nulls(len(positions) - len(doc_ids), pa.int64())
        return pa.record_batch(
            {
                "doc_id": pa.concat_arrays([null_doc_ids, pa.array(doc_ids)]),
                "start": token_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": text.to_binary_array(token_ids, offsets - offsets[0]),
            }
        )


def read_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the corpus manifest, which has one row per shard."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
        f"{corpus_dir}/manifest"
    )


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian uint32 values, regardless of the id width on disk.
    """

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = ShardReader(corpus_dir, entry["name"])
            doc_offsets = shard.boundaries.select(np.arange(len(shard)))
            batch_starts = np.unique(doc_offsets // _READ_TOKENS, return_index=True)[
                1
            ].tolist()
            for first, stop in zip(batch_starts, [*batch_starts[1:], len(shard)]):
                yield shard.read(first, stop, entry["start"])

    manifest = read_manifest(spark, corpus_dir)
    partitioned = manifest.repartitionByRange(max(manifest.count(), 1), "start")
    return partitioned.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )
