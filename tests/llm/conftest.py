"""Corpus table fixture for end-to-end job tests."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

NUM_FILES = 3


def add_near_duplicate_chains(embeddings: pa.Table) -> pa.Table:
    """Append synthetic chains of vectors, each a near-duplicate of the previous vector."""
    rng = np.random.default_rng(0)
    rows = embeddings.to_pylist()
    for row in rows[:20]:
        vector = np.array(row["embedding"])
        for _ in range(4):
            noise = rng.normal(size=len(vector))
            vector += 0.13 * np.linalg.norm(vector) * noise / np.linalg.norm(noise)
            rows.append(
                row | {"vec_id": 10**6 + len(rows), "embedding": vector.tolist()}
            )
    return pa.Table.from_pylist(rows, embeddings.schema)


@pytest.fixture(scope="session")
def scattered_dir(tmp_path_factory, sample_dir):
    """Split the smallest sample tables into several files each, so every stage runs several tasks."""
    output_dir = tmp_path_factory.mktemp("scattered")
    source_dir = Path(sample_dir).with_name("sf0.001")
    names = ("documents.parquet", "labels.parquet", "embeddings.parquet")
    documents, labels, embeddings = (pq.read_table(source_dir / name) for name in names)
    for name, table in zip(
        names, [documents, labels, add_near_duplicate_chains(embeddings)]
    ):
        (output_dir / name).mkdir()
        for part in range(NUM_FILES):
            part_table = table.take(np.arange(part, len(table), NUM_FILES))
            pq.write_table(part_table, output_dir / name / f"{part}.parquet")
    return str(output_dir)
