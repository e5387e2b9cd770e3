"""Test source mixing against targets from an iterative reference implementation."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, get, lit

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_prose,
    read_sample_table,
)
from tests.support import assert_rows, collect_rows
from tickweave.llm import jobs, mixing


def reference_source_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sorted_sources, cycle([5, 2, 1]))), {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if budget_per_weight * weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: budget_per_weight * weight
                for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_meets_targets(report: list, rows: list[tuple]) -> None:
    expected_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    assert_rows([(row.doc_id, row.size, row.source) for row in report], expected_sizes)
    rows_by_source = defaultdict(list)
    for row in report:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_source_targets(sizes).items():
        source_rows, epochs = rows_by_source[source], int(
            target / max(sizes[source], 1)
        )
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(
            row.taken == row.copies * row.size <= 3 * row.size for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {epochs, epochs + 1}
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_sample_sources_meet_targets_within_tolerance(spark, sample_dir):
    rows = read_sample_table(sample_dir, "documents", "doc_id", "text", "source")
    assert_meets_targets(jobs.source_mix(spark, sample_dir).collect(), rows)


def test_handles_edge_cases_skew_and_capped_sources(spark, many_partitions):
    rows = [
        (n, generate_prose(n, 500), "hot" if n % 3 else f"Z{n % 4}") for n in range(200)
    ]
    rows += [
        *make_edge_case_rows(),
        (500, None, "wordless"),
        (501, "x", "🙂"),
        (502, generate_prose(0, 200), "a"),
    ]
    mix = jobs.mix_by_word_count(documents(spark, rows))
    report = mix.report().collect()
    assert_meets_targets(report, rows)
    assert any(row.target == 3 * row.source_size > 0 for row in report)

    mixed_rows = collect_rows(mix.documents())
    assert Counter(row[0] for row in mixed_rows) == Counter(
        row.doc_id for row in report for _ in range(row.copies)
    )
    assert set(mixed_rows) <= {(*row, *CONFLICTING_COLUMNS) for row in rows}
    rerun_df = jobs.mix_by_word_count(
        documents(spark, rows[::-1], partitions=5)
    ).report()
    assert_rows(rerun_df, list(map(tuple, report)))


def test_samples_in_proportion_to_quality_and_excludes_unweighted_sources(spark):
    docs = documents(
        spark, [(n, "word") for n in range(6_000)] + [(-1, "word", "unweighted")]
    )
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    quality = get(lit([4.0, 1.0, float("nan")]), (col("doc_id") % 4).cast("int"))
    mix = mixing.mix_sources(
        docs, weights, mixing.word_count(), quality, budget_share=0.1
    )
    sample_counts = Counter(
        row.doc_id % 4 for row in mix.report().filter("taken > 0").collect()
    )
    assert (
        sample_counts.total() == 600
        and set(sample_counts) == {0, 1}
        and 2.8 < sample_counts[0] / sample_counts[1] < 4.5
    )


def test_empty_input_returns_empty_mix(spark):
    mix = jobs.mix_by_word_count(documents(spark, []))
    assert mix.report().isEmpty() and mix.documents().isEmpty()
