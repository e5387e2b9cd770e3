"""Test line protocol serialization for file exports and database writes."""

import json
import math
import re
import uuid

import pytest

from tests.support import (
    T0,
    assert_rows,
    append_input_file,
    make_frame,
    to_utc_datetime,
    make_records,
    collect_rows,
    run_sql,
)
from tickweave.jobs import sql
from tickweave.jobs.store import series_line_export
from tickweave.operators.line_protocol import to_lines
from tickweave.sources.series_database import SeriesDatabase
from tickweave.sources.topic import FolderTopic
from tickweave.streaming.core import start_summary
from tickweave.streaming.runner import Run

# The URL and token are dummy values; these tests make no network requests.
URL = "https://series.invalid/api/v2/write?bucket=ticks"
TOKEN = "made-up-token"

POINT_SCHEMA = (
    "measurement string, symbol string, point_time timestamp, total_quantity double, "
    "average_price double"
)
LINE_PATTERN = re.compile(
    r"((?:\\.|[^\\, ])+)(?:,symbol=((?:\\.|[^\\, =])+))? (\S+) (-?\d+)"
)


def unescape(text: str) -> str:
    return re.sub(
        r"\\(.)", lambda match: {"n": "\n", "r": "\r"}.get(match[1], match[1]), text
    )


def parse_line(line: str) -> tuple:
    measurement, symbol, field_set, timestamp_ns = LINE_PATTERN.fullmatch(line).groups(
        ""
    )
    fields = {
        name: float(value) for name, value in re.findall(r"(\w+)=([^,]+)", field_set)
    }
    values = fields.get("total_quantity"), fields.get("average_price")
    return unescape(measurement), unescape(symbol), int(timestamp_ns), *values


@pytest.fixture
def outbox(tmp_path):
    """Return a fake HTTP sender that saves each request to a file, and a function to read them."""
    outbox_dir = tmp_path / "outbox"
    outbox_dir.mkdir()

    def send(request) -> None:
        captured = [
            request.full_url,
            request.get_header("Authorization"),
            request.data.decode(),
        ]
        (outbox_dir / uuid.uuid4().hex).write_text(json.dumps(captured))

    return send, lambda: sorted(
        json.loads(path.read_text()) for path in outbox_dir.iterdir()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "extreme_dir"])
def test_every_latest_point_is_exported_as_valid_line_or_rejected(
    request, spark, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    statement = f"""
        WITH {sql.CURRENT_POINTS}
        SELECT measurement, coalesce(symbol, ''), point_us::HUGEINT * 1000 AS nanoseconds,
               CASE WHEN isfinite(total_quantity) THEN total_quantity END,
               CASE WHEN isfinite(average_price) THEN average_price END
        FROM current_points"""
    valid_predicate = """(isfinite(total_quantity) OR isfinite(average_price))
        AND symbol IS DISTINCT FROM '' AND abs(nanoseconds) < 2 ** 63"""
    rows = collect_rows(run_sql(data_dir, f"{statement} WHERE {valid_predicate}"))
    lines = collect_rows(series_line_export(spark, data_dir, str(tmp_path)))
    assert_rows(
        [parse_line(line) for (line,) in lines],
        [(*r[:2], int(r[2]), *r[3:]) for r in rows],
    )
    n_rejected = spark.read.parquet(f"{tmp_path}/rejected").count()
    assert len(lines) + n_rejected == run_sql(data_dir, statement).num_rows


def test_invalid_points_are_rejected_before_database_write(spark, tmp_path, outbox):
    rejection_reasons = {
        ("#m", "A", to_utc_datetime(0), 1.0, 1.0): "bad_measurement",
        ("", "A", to_utc_datetime(0), 1.0, 1.0): "bad_measurement",
        ("m", "", to_utc_datetime(0), 1.0, 1.0): "empty_tag",
        ("m", "A", to_utc_datetime(10 * T0), 1.0, 1.0): "time_out_of_range",
        ("m", "A", None, 1.0, 1.0): "time_out_of_range",
        ("m", "A", to_utc_datetime(0), math.inf, None): "no_value",
    }
    send, read_requests = outbox
    points_df = spark.createDataFrame(
        [*rejection_reasons, ("m", None, to_utc_datetime(0), 1.0, None)], POINT_SCHEMA
    )
    SeriesDatabase(URL, send=send, rejects=f"{tmp_path}/rejects").write(points_df)
    assert read_requests() == [[URL, None, "m total_quantity=1.0 0"]]
    expected = [(*point, reason) for point, reason in rejection_reasons.items()]
    assert_rows(spark.read.parquet(f"{tmp_path}/rejects"), expected)


def test_escapes_separators_and_omits_null_and_non_finite_values(spark):
    points = [
        ("a b,c=d", "x y,z=\\", to_utc_datetime(1), 1e-9, 25_000_000.0),
        ("m", "two\r\nlines", to_utc_datetime(-1), 2.0, math.nan),
        ("m", None, to_utc_datetime(0), None, -3.5),
        ("m", None, to_utc_datetime(0), -math.inf, None),
    ]
    assert_rows(
        to_lines(spark.createDataFrame(points, POINT_SCHEMA)),
        [
            (
                r"a\ b\,c=d,symbol=x\ y\,z\=\\ total_quantity=1.0E-9,average_price=2.5E7 1000000",
            ),
            (r"m,symbol=two\r\nlines total_quantity=2.0 -1000000",),
            ("m average_price=-3.5 0",),
        ],
    )


def test_each_task_posts_points_in_bounded_batches(spark, outbox):
    send, read_requests = outbox
    points_df = spark.createDataFrame(
        [("m", "A", to_utc_datetime(n), 1.0, 2.0) for n in range(5)], POINT_SCHEMA
    )
    database = SeriesDatabase(URL, TOKEN, lines_per_request=2, send=send)
    database.write(points_df.coalesce(1))
    database.write(points_df.limit(0))
    assert [len(body.splitlines()) for _, _, body in read_requests()] == [2, 2, 1]
    assert {(url, header) for url, header, _ in read_requests()} == {
        (URL, f"Token {TOKEN}")
    }
    assert TOKEN not in repr(database)


def test_failed_write_stops_summary_and_is_retried_on_restart(spark, tmp_path, outbox):
    def fail_request(request) -> None:
        raise OSError("made-up outage of the database")

    def run_summary(database: SeriesDatabase) -> None:
        run_config = Run(
            f"{tmp_path}/checkpoint", None, {"spark.sql.shuffle.partitions": "2"}
        )
        stream_df = FolderTopic(f"{tmp_path}/topic").stream(spark)
        start_summary(stream_df, database, run_config).awaitTermination()

    send, read_requests = outbox
    frames = [make_frame("AAA", 0, price=5, quantity=2), make_frame("AAA", 30_000)]
    append_input_file(tmp_path / "topic", "topic_records", make_records(frames))
    with pytest.raises(Exception, match="made-up outage"):
        run_summary(SeriesDatabase(URL, send=fail_request))
    run_summary(SeriesDatabase(URL, send=send))
    line = f"trades_summary,symbol=AAA total_quantity=2.0,average_price=5.0 {T0}000000"
    assert read_requests() == [[URL, None, line]]
