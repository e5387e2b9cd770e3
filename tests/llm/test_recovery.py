"""Tests that corpus jobs return the same results after shuffle output loss (executor failure)."""

import pytest

from tests.support import assert_rows, losing_shuffle_output, collect_rows
from tickweave.llm import jobs


@pytest.mark.parametrize(
    "job",
    [
        jobs.source_mix,
        jobs.toxicity_scores,
        jobs.token_export,
        jobs.license_scan,
        jobs.quality_selection,
        jobs.similar_documents,
        jobs.packed_windows,
        jobs.embedding_duplicates,
        jobs.text_duplicates,
    ],
)
def test_job_recovers_from_lost_shuffle_output(
    spark, many_partitions, scattered_dir, job
):
    baseline = collect_rows(job(spark, scattered_dir))
    with losing_shuffle_output(spark) as affected_shuffle_ids:
        recovered = collect_rows(job(spark, scattered_dir))
    assert affected_shuffle_ids and baseline
    assert_rows(recovered, baseline)
