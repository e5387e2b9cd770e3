"""Tests for the corpus pipeline: per-stage filtering and handling of edge-case rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    reference_token_ids,
    generate_prose,
)
from tests.llm.test_quality import generate_low_quality_text
from tests.llm.test_toxicity import generate_toxic_text
from tests.support import collect_rows
from tickweave.sources.tables import write_table

CLEAN = range(300)
JUNK = range(300, 340)
TOXIC = range(340, 400)
COPIES = range(400, 420)


def write_corpus(data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    tables = {
        "documents": (
            rows,
            {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
        ),
        "labels": (
            labels,
            {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
        ),
    }
    for name, (records, types) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(types, row)) for row in records], pa.schema(types)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    texts = {n: generate_prose(n, 300) for n in CLEAN} | {
        n: generate_low_quality_text(n) for n in JUNK
    }
    texts |= {n: generate_toxic_text(n, 300) for n in TOXIC} | {
        n: f"{texts[n - 400]} et" for n in COPIES
    }
    rows = [(n, text, "abc"[min(n % 5, 2)]) for n, text in texts.items()]
    labels = [(n, int(n not in JUNK), int(n in TOXIC)) for n in texts if n % 4]
    return write_corpus(tmp_path_factory.mktemp("planted"), rows, labels)


def test_each_stage_removes_expected_documents(spark, tmp_path, planted_dir):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        input_df = results[-1] if results else docs
        results.append(
            write_table(stage(spark, input_df, planted_dir), f"{tmp_path}/{name}")
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    high_quality, non_toxic, deduplicated, mixed = (
        sorted(collect_rows(df)) for df in results[:-1]
    )
    assert [row[0] for row in high_quality] == [*CLEAN, *TOXIC, *COPIES]
    assert [row[0] for row in non_toxic] == [*CLEAN, *COPIES]
    assert [row[0] for row in deduplicated] == [*CLEAN]
    assert set(mixed) < set(deduplicated)
    assert [sum(row[2] == source for row in mixed) for source in "abc"] == [180, 80, 40]
    n_tokens = sum(
        map(len, reference_token_ids("byte_bpe_50k.json", [row[1] for row in mixed], 0))
    )
    assert collect_rows(results[-1].agg(F.sum("length"))) == [(n_tokens,)]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_does_not_modify_edge_case_rows(spark, planted_dir, name, stage):
    rows = make_edge_case_rows() + [
        (n, generate_prose(n, 300), "b") for n in range(100)
    ]
    output_rows = collect_rows(stage(spark, documents(spark, rows), planted_dir))
    assert output_rows and set(output_rows) <= {
        (*row, *CONFLICTING_COLUMNS) for row in rows
    }


def test_empty_input_returns_no_pieces(spark, tmp_path):
    pieces = corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path, [], []))
    assert pieces.isEmpty() and {"doc_id", "sequence_id", "ids"} < set(pieces.columns)
