"""Test the corpus jobs against their reference SQL and through the CLI."""

import duckdb
import pytest

from tests.llm.corpus import read_sample_table
from tests.support import assert_rows, get_reference_sql
from tickweave.llm import jobs, token_files
from tickweave.llm.__main__ import main


@pytest.mark.parametrize(
    "job, table",
    [(jobs.text_duplicates, "documents"), (jobs.embedding_duplicates, "embeddings")],
)
def test_duplicates_match_all_pairs_reference_sql(spark, scattered_dir, job, table):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{scattered_dir}/{table}.parquet/*").to_view(table)
        expected = connection.sql(get_reference_sql(job)).to_arrow_table()
    result_df = job(spark, scattered_dir)
    assert result_df.columns == expected.column_names and not all(
        expected["kept"].to_pylist()
    )
    assert_rows(result_df, expected)


def test_cli_writes_result_and_token_files(spark, monkeypatch, tmp_path, sample_dir):
    monkeypatch.setattr("tickweave.llm.__main__.build_session", lambda name: spark)
    result_path = f"{tmp_path}/result"
    output_path = f"{tmp_path}/tokens"
    main(
        [
            "token_export",
            "--data",
            sample_dir,
            "--result",
            result_path,
            "--output",
            output_path,
        ]
    )
    doc_ids = read_sample_table(sample_dir, "documents", "doc_id")
    assert_rows(spark.read.parquet(result_path).select("doc_id"), doc_ids)
    assert_rows(
        token_files.read_token_files(spark, output_path).select("doc_id"), doc_ids
    )


@pytest.mark.parametrize("argv", [["--help"], ["text_duplicates", "--help"]])
def test_cli_help_includes_job_description(capsys, argv):
    with pytest.raises(SystemExit, match="0"):
        main(argv)
    assert "at least 80% of their word pairs" in " ".join(
        capsys.readouterr().out.split()
    )
