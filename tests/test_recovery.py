"""Verify that losing shuffle output (e.g. on executor failure) does not change job results.

These jobs sample range partition boundaries, number rows by position within a partition, or salt
keys. Any of these steps could be nondeterministic across task retries.
"""

import pytest

from tests.support import assert_matches_sql, losing_shuffle_output, get_reference_sql
from tickweave.jobs import ingest, market
from tickweave.plans.sizing import BROADCAST_LIMIT_SETTING


@pytest.mark.parametrize(
    "job",
    [
        ingest.feed_to_topic,
        market.turnover_rollup,
    ],
)
def test_lost_shuffle_output_does_not_change_results(
    spark, configure, many_partitions, awkward_dir, job
):
    configure(BROADCAST_LIMIT_SETTING, 0)
    with losing_shuffle_output(spark) as injected_failures:
        assert_matches_sql(job(spark, awkward_dir), awkward_dir, get_reference_sql(job))
    assert injected_failures
