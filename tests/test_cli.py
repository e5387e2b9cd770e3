"""End-to-end CLI tests, from frames in the landing directory to reads of the series store."""

import zlib

import pytest

from tests.support import (
    T0,
    assert_rows,
    append_input_file,
    make_frame,
    to_utc_datetime,
    make_records,
    run_sql,
)
from tickweave.cli import build_parser, main
from tickweave.jobs.archive import TRADE_DEDUP_SQL
from tickweave.jobs.catalog import all_jobs
from tickweave.jobs.quality import watermark_progress

FRAMES = [
    make_frame("AAA", 1_000, 10, 1),
    make_frame("AAA", 31_000, 20, 2),
    make_frame("AAA", 200_000, 30, 4),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding ``~`` to ``tmp_path``."""
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()], spark
    )


@pytest.fixture
def landed(tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "frames.jsonl").write_text(
        "\n".join([*FRAMES, make_frame("BBB"), "junk"])
    )


@pytest.fixture
def stored(spark, tmp_path, run):
    """Return a function that reads the first hour of AAA points through the CLI."""

    def read_points(result_dir: str, store: str = "series"):
        range_args = "--start 2024-01-01 --stop 2024-01-01T03:00+02:00"
        run(
            f"read --store ~/{store} --symbols AAA {range_args} --result ~/{result_dir}"
        )
        return spark.read.parquet(f"{tmp_path}/{result_dir}").drop("symbol")

    return read_points


def test_summarize_default_arguments():
    args = build_parser().parse_args(
        "summarize --source a --target b --checkpoint c".split()
    )
    assert (args.window, args.delay, args.trigger) == (
        "10 seconds",
        "15 seconds",
        "15 seconds",
    )
    assert (args.topic, args.measurement, args.drain) == (
        "trades-raw",
        "trades_summary",
        False,
    )


def test_relay_summarize_reprocess_and_maintain(run, landed, stored, capsys):
    run(
        "relay --source ~/landing --symbols aaa --target ~/topic --checkpoint ~/one --drain"
    )
    run("summarize --source ~/topic --target ~/series --checkpoint ~/two --drain")
    finalized_points = [
        (to_utc_datetime(T0), 1.0, 10.0),
        (to_utc_datetime(T0 + 30_000), 2.0, 20.0),
    ]
    assert_rows(stored("streamed"), finalized_points)

    run("reprocess --source ~/topic --target ~/series")
    run("maintain --store ~/series --keep-days 100000")
    assert_rows(
        stored("reprocessed"),
        [*finalized_points, (to_utc_datetime(T0 + 200_000), 4.0, 30.0)],
    )

    run("recover --source ~/two")
    assert str(T0 + 200_000) in capsys.readouterr().out
    run("maintain --store ~/series")
    assert capsys.readouterr().out == "point_date=2024-01-01\n"
    run("compact series --source ~/series --target ~/compacted")
    assert_rows(stored("expired", "compacted"), [(to_utc_datetime(T0), 7.0, 20.0)])


def test_latency_and_lateness_jobs_read_relay_output(spark, tmp_path, run):
    received_at = to_utc_datetime(9 * T0)
    feed = [
        {"frame_id": n, "value": FRAMES[n], "received_at": received_at}
        for n in range(3)
    ]
    append_input_file(tmp_path / "feed", "feed_frames", feed)
    source_args = "--source ~/feed --format parquet --symbols aaa"
    stream_args = "--drain --checkpoint"
    run(f"relay {source_args} --target ~/topic_records.parquet {stream_args} ~/one")
    run(
        f"latency --frames ~/feed --source ~/topic_records.parquet --target ~/out {stream_args} ~/two"
    )
    partition = zlib.crc32(b"AAA") % 8
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"), [(n, partition, n, 0) for n in range(3)]
    )
    (trigger,) = watermark_progress(spark, str(tmp_path)).collect()
    assert (trigger.n_records, trigger.n_late) == (3, 0)


def test_chain_with_custom_window_duration(spark, tmp_path, landed, stored):
    dirs_by_flag = {
        "source": "landing",
        "via": "topic",
        "target": "series",
        "checkpoint": "progress",
    }
    options = [f"--{flag}={tmp_path}/{name}" for flag, name in dirs_by_flag.items()]
    main(["chain", *options, "--symbols=AAA", "--window=1 minute", "--drain"], spark)
    assert_rows(stored("chained"), [(to_utc_datetime(T0), 3.0, 15.0)])


def test_quarantine_and_resend(spark, tmp_path, run, landed):
    run(
        "quarantine --source ~/landing --symbols aaa --target ~/refused --checkpoint ~/one --drain"
    )
    expected = [(make_frame("BBB"), "not_subscribed"), ("junk", "not_json")]
    assert_rows(spark.read.parquet(f"{tmp_path}/refused"), expected)

    run("resend --source ~/refused --symbols aaa bbb --target ~/again")
    assert_rows(spark.read.text(f"{tmp_path}/again"), [(make_frame("BBB"),)])


def test_ingest(spark, tmp_path, run, landed):
    run("ingest --source ~/landing --target ~/raw --checkpoint ~/progress --drain")
    assert spark.read.parquet(f"{tmp_path}/raw").count() == 5


@pytest.mark.parametrize(
    "command",
    [
        "view silences",
        "view bursts",
        "turnover --instruments ~/listing",
        "latency --frames ~/feed",
        "misdated --max-lead-seconds 15",
    ],
)
def test_additional_streaming_commands_write_rows(spark, tmp_path, run, command):
    append_input_file(tmp_path / "topic", "topic_records", make_records(FRAMES))
    append_input_file(
        tmp_path / "listing", "instruments", [{"symbol": "AAA", "quote_asset": "A"}]
    )
    append_input_file(
        tmp_path / "feed",
        "feed_frames",
        [{"value": FRAMES[0], "received_at": to_utc_datetime(T0)}],
    )
    run(f"{command} --source ~/topic --target ~/view --checkpoint ~/progress --drain")
    assert spark.read.parquet(f"{tmp_path}/view").count() > 0


def test_jobs_are_listed_and_run_by_name(spark, tmp_path, run, awkward_dir, capsys):
    run("jobs")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )
    run("jobs trade_dedup")
    assert "Copies share symbol and id" in capsys.readouterr().out

    run(f"job trade_dedup --data {awkward_dir} --output ~/stored --result ~/rows")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rows"), run_sql(awkward_dir, TRADE_DEDUP_SQL)
    )
    assert (tmp_path / "stored" / "trades").is_dir()

    run(f"job top_movers --data {awkward_dir}")
    assert "price_ratio" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="stores nothing"):
        run(f"job top_movers --data {awkward_dir} --output ~/unused")
