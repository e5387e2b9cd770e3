"""Helpers for comparing results and for building small input tables."""

import inspect
import json
import math
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickweave import schemas

# 2024-01-01 00:00:00 UTC. Test timestamps are millisecond offsets from this value.
T0 = 1_704_067_200_000


def to_utc_datetime(epoch_ms: float) -> datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=epoch_ms)


def make_frame(symbol="AAA", at=0, price=1, quantity=1, **fields) -> str:
    """Build a JSON trade frame ``at`` ms after ``T0``, merging ``fields`` into its payload."""
    data = {
        "e": "aggTrade",
        "E": T0 + at,
        "s": symbol,
        "p": str(price),
        "q": str(quantity),
    }
    return json.dumps(
        {"stream": f"{str(symbol).lower()}@aggTrade", "data": data | fields}
    )


def make_records(
    values: Iterable[str | bytes | None], delivery_no: int = 0
) -> list[dict]:
    """Build one ``topic_records`` row per value, all in the same delivery."""
    return [
        {
            "partition_no": 0,
            "record_offset": 10_000 * delivery_no + offset,
            "topic": "trades-raw",
            "value": value.encode() if isinstance(value, str) else value,
            "appended_at": to_utc_datetime(T0 + 15_000 * delivery_no),
            "delivery_no": delivery_no,
        }
        for offset, value in enumerate(values)
    ]


def make_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(schemas.TABLE_SCHEMAS[name]))
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_input_file(source_dir: Path, name: str, rows: Sequence[Mapping]) -> None:
    """Atomically add a Parquet file of input rows to a directory that a stream may be watching."""
    source_dir.mkdir(parents=True, exist_ok=True)
    staging_path = source_dir / "_incoming"
    pq.write_table(make_arrow_table(name, rows), staging_path)
    staging_path.rename(source_dir / f"{uuid.uuid4().hex}.parquet")


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's reference DuckDB query from its module, or None if it has none."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in schemas.TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            pattern = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(pattern).to_view(name)
        return connection.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the local time zone."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrow_table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, datetime))
    ]
    timestamps = [value.timestamp() for value in row if isinstance(value, datetime)]
    rounded_floats = [f"{value:.6e}" for value in row if isinstance(value, float)]
    return exact_values, timestamps, rounded_floats


def _same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that two results have the same rows in any order, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(
            result if isinstance(result, list) else collect_rows(result), key=_sort_key
        )
        for result in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_same, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    expected = run_sql(data_dir, query)
    assert (
        actual.columns == expected.column_names
    ), f"{actual.columns} are the wrong columns"
    assert_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[list[int]]:
    """Simulate executor loss by unregistering one map output from each new shuffle.

    The output is unregistered shortly after the shuffle write, so before or during the shuffle
    read. Yields the IDs of the affected shuffles.
    """
    env = spark.sparkContext._jsc.sc().env()
    tracker = env.mapOutputTracker()
    block_manager_id = env.blockManager().blockManagerId()
    statuses = tracker.shuffleStatuses()
    stop_event = threading.Event()
    affected_ids = []

    def get_shuffle_ids() -> set[int]:
        return set(map(int, statuses.keys().mkString(" ").split()))

    def is_written(shuffle_id: int) -> bool:
        none_missing = (
            tracker.findMissingPartitions(shuffle_id).toString().endswith("())")
        )
        return none_missing and tracker.getNumAvailableOutputs(shuffle_id) > 0

    def drop_map_outputs(existing_ids: set[int]) -> None:
        while not stop_event.wait(0.05):
            for shuffle_id in filter(
                is_written, get_shuffle_ids().difference(existing_ids, affected_ids)
            ):
                try:
                    tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
                    affected_ids.append(shuffle_id)
                except Py4JJavaError:
                    assert not tracker.containsShuffle(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs, get_shuffle_ids())
        try:
            yield affected_ids
        finally:
            stop_event.set()
        future.result()
