"""The command line: run the live streams, read and maintain the store, and run any job."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tickweave import defaults, schemas
from tickweave.jobs.catalog import all_jobs
from tickweave.operators.relay import get_rejected_frames, get_relayed_frames
from tickweave.operators.summary import summarize_records, to_points
from tickweave.session import build_session, scale_shuffle_partitions
from tickweave.sources.feed import land_frames, read_frame_files, with_file_arrival
from tickweave.sources.series_database import SeriesDatabase
from tickweave.sources.series_store import SeriesStore
from tickweave.sources.tables import get_largest_table_bytes
from tickweave.sources.topic import Topic, open_topic
from tickweave.streaming import core, windows
from tickweave.streaming.alerts import PriceJumps, Silences
from tickweave.streaming.batch_log import BatchLog
from tickweave.streaming.latency import compute_relay_latency
from tickweave.streaming.live_tables import LatestTrades, LiveCandles
from tickweave.streaming.recovery import read_open_windows
from tickweave.streaming.runner import Run, start_parquet_append

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser

_LIVE_TABLES = {
    "candles": LiveCandles,
    "latest-trade": LatestTrades,
    "price-jumps": PriceJumps,
    "silences": Silences,
}

# Views whose final rows are appended to a table, with the column that dates a row.
_WINDOWED_VIEWS = {
    "dedup-summary": (windows.deduplicated_summary, "window_start_ms"),
    "sliding-summary": (windows.sliding_summary, "window_start_ms"),
    "minute-rollup": (windows.minute_rollup, "minute_ms"),
    "bursts": (windows.trade_bursts, "start_ms"),
}


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Append the lines of landed frame files to a raw table."""
    core.start_file_ingestion(
        spark, args.source, args.target, _build_run_config(args)
    ).awaitTermination()


def _relay(spark: SparkSession, args: Arguments) -> None:
    """Publish the subscribed trade frames of the feed to a topic."""
    frames = _read_frames_with_arrival(spark, args)
    topic = _open_topic(args.target, args)
    query = core.start_relay(
        frames, _read_subscriptions(spark, args), topic, _build_run_config(args)
    )
    query.awaitTermination()


def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Append the frames that the relay refuses to a table, each with the reason."""
    refused = get_rejected_frames(
        _read_frame_stream(spark, args.source, args.format),
        _read_subscriptions(spark, args),
    )
    start_parquet_append(
        refused, args.target, _build_run_config(args)
    ).awaitTermination()


def _resend(spark: SparkSession, args: Arguments) -> None:
    """Land the quarantined frames that the subscriptions now admit, for the relay to pick up."""
    quarantined = spark.read.schema("value string").parquet(args.source)
    land_frames(
        get_relayed_frames(quarantined, _read_subscriptions(spark, args)), args.target
    )


def _summarize(spark: SparkSession, args: Arguments) -> None:
    """Stream a topic into final volume and mean-price points in a series store or database."""
    records = _open_topic(args.source, args).stream(spark)
    query = core.start_summary(
        records,
        _open_sink(spark, args),
        _build_run_config(args),
        _build_summary_options(args),
    )
    BatchLog(spark, f"{args.checkpoint}/batches").follow(query)


def _chain(spark: SparkSession, args: Arguments) -> None:
    """Run the relay and the summary together, from the feed to the stored series."""
    relay, summary = core.start_relay_and_summary(
        _read_frames_with_arrival(spark, args),
        _read_subscriptions(spark, args),
        _open_topic(args.via, args),
        _open_sink(spark, args),
        _build_run_config(args),
        _build_summary_options(args),
    )
    BatchLog(spark, f"{args.checkpoint}/batches").follow(summary, relay)


def _misdated(spark: SparkSession, args: Arguments) -> None:
    """Append the records that a summary keeps out for lying too far ahead to a table."""
    records = _open_topic(args.source, args).stream(spark)
    query = core.start_quarantine(
        records, args.target, _build_run_config(args), args.max_lead_seconds
    )
    query.awaitTermination()


def _view(spark: SparkSession, args: Arguments) -> None:
    """Keep another live view of a topic: candles, alerts, rollups or bursts."""
    records = _open_topic(args.source, args).stream(spark)
    if args.name in _LIVE_TABLES:
        query = _LIVE_TABLES[args.name](spark, args.target).start(
            records, _build_run_config(args)
        )
    else:
        view, time_ms = _WINDOWED_VIEWS[args.name]
        run = _build_run_config(args).with_settings(windows.BURST_SETTINGS)
        query = start_parquet_append(view(records), args.target, run, time_ms)
    query.awaitTermination()


def _turnover(spark: SparkSession, args: Arguments) -> None:
    """Stream the market's turnover per quote asset and minute."""
    records = _open_topic(args.source, args).stream(spark)
    minutes = windows.compute_quote_turnover(
        records, spark.read.parquet(args.instruments)
    )
    start_parquet_append(
        minutes, args.target, _build_run_config(args), "minute_ms"
    ).awaitTermination()


def _latency(spark: SparkSession, args: Arguments) -> None:
    """Stream how long each frame took from the feed to the topic."""
    records = _open_topic(args.source, args).stream(spark)
    matches = compute_relay_latency(
        _read_frame_stream(spark, args.frames, "parquet"), records
    )
    start_parquet_append(
        matches, args.target, _build_run_config(args)
    ).awaitTermination()


def _reprocess(spark: SparkSession, args: Arguments) -> None:
    """Summarise a whole retained topic in batch, late trades too, and upsert the points."""
    summary = summarize_records(_open_topic(args.source, args).read(spark), args.window)
    _open_sink(spark, args).write(to_points(summary, args.measurement))


def _read(spark: SparkSession, args: Arguments) -> None:
    """Read the points of some symbols in a time range from a series store."""
    store = SeriesStore(spark, args.store)
    points = store.read_range(args.measurement, args.symbols, args.start, args.stop)
    _write_or_show(points.orderBy("symbol", "point_time"), args)


def _maintain(spark: SparkSession, args: Arguments) -> None:
    """Downsample and expire a series store; print the raw partitions that it no longer reads."""
    store = SeriesStore(spark, args.store)
    store.downsample(args.measurement)
    store.expire(args.keep_days)
    for day in store.expired_days():
        print(f"point_date={day}")


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Copy only the current rows of a series store or live table to a new folder."""
    if args.name == "series":
        SeriesStore(spark, args.source).compact(args.target)
    else:
        _LIVE_TABLES[args.name](spark, args.source).table.compact(args.target)


def _recover(spark: SparkSession, args: Arguments) -> None:
    """Read the windows that a stopped summary still holds open from its checkpoint."""
    _write_or_show(read_open_windows(spark, args.source), args)


def _job(spark: SparkSession, args: Arguments) -> None:
    """Run one of the ready-made jobs on a folder of input tables."""
    job = all_jobs()[args.name]
    if args.output and "output" not in inspect.signature(job).parameters:
        raise SystemExit(f"{args.name} stores nothing; use --result to keep its rows")
    scale_shuffle_partitions(spark, get_largest_table_bytes(spark, args.data))
    _write_or_show(
        job(spark, args.data, **({"output": args.output} if args.output else {})), args
    )


def _print_jobs(chosen: str | None) -> None:
    if chosen:
        print(inspect.getdoc(all_jobs()[chosen]))
        return
    for name, job in all_jobs().items():
        print(f"{name:26} {job.__doc__.splitlines()[0]}")


def _build_run_config(args: Arguments) -> Run:
    return Run(args.checkpoint, None if args.drain else args.trigger)


def _build_summary_options(args: Arguments) -> core.SummaryOptions:
    return core.SummaryOptions(
        args.window, args.delay, args.measurement, args.max_lead_seconds
    )


def _open_sink(spark: SparkSession, args: Arguments) -> core.PointSink:
    if args.target.startswith(("http://", "https://")):
        token = args.token_file.read_text().strip() if args.token_file else None
        return SeriesDatabase(args.target, token, rejects=args.rejects)
    return SeriesStore(spark, args.target)


def _open_topic(address: str, args: Arguments) -> Topic:
    return open_topic(address, args.topic, dict(args.option))


def _read_frame_stream(spark: SparkSession, folder: str, file_format: str) -> DataFrame:
    if file_format == "lines":
        return read_frame_files(spark, folder)
    return spark.readStream.schema(schemas.TABLE_SCHEMAS["feed_frames"]).parquet(folder)


def _read_frames_with_arrival(spark: SparkSession, args: Arguments) -> DataFrame:
    frames = _read_frame_stream(spark, args.source, args.format)
    return with_file_arrival(frames) if args.format == "lines" else frames


def _read_subscriptions(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.symbols:
        return spark.range(1).select(explode(lit(args.symbols)).alias("symbol"))
    return spark.read.parquet(args.subscriptions)


def _write_or_show(rows: DataFrame, args: Arguments) -> None:
    if args.result:
        rows.write.parquet(args.result)
    else:
        rows.show(args.rows, truncate=False)


def _time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _pair(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _feed_options(parser: Parser) -> None:
    parser.add_argument(
        "--source", required=True, help="folder in which frame files land"
    )
    parser.add_argument("--format", choices=["lines", "parquet"], default="lines")
    _subscription_options(parser)


def _subscription_options(parser: Parser) -> None:
    wanted = parser.add_mutually_exclusive_group(required=True)
    wanted.add_argument("--symbols", nargs="+", help="symbols to follow, in any case")
    wanted.add_argument("--subscriptions", help="Parquet table with a column 'symbol'")


def _topic_options(parser: Parser, flag: str = "--source") -> None:
    parser.add_argument(
        flag, required=True, help="the topic: kafka://host:port, or a folder"
    )
    parser.add_argument(
        "--topic", default=defaults.TOPIC, help="its name (%(default)s)"
    )
    parser.add_argument(
        "--option",
        type=_pair,
        action="append",
        default=[],
        help="NAME=VALUE for its connector",
    )


def _stream_options(parser: Parser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="durable shared folder for progress"
    )
    timing = parser.add_mutually_exclusive_group()
    timing.add_argument(
        "--trigger", default=defaults.TRIGGER, help="interval (%(default)s)"
    )
    timing.add_argument(
        "--drain", action="store_true", help="work off the backlog and end"
    )


def _summary_options(parser: Parser) -> None:
    parser.add_argument(
        "--target",
        required=True,
        help="folder of a series store, or a database's write URL",
    )
    parser.add_argument(
        "--token-file", type=Path, help="file with the database's access token"
    )
    parser.add_argument(
        "--rejects", help="folder for the points that the database cannot take"
    )
    parser.add_argument("--measurement", default=defaults.MEASUREMENT)
    parser.add_argument(
        "--window", default=defaults.WINDOW, help="length (%(default)s)"
    )


def _watermark_options(parser: Parser) -> None:
    parser.add_argument(
        "--delay", default=defaults.DELAY, help="allowed lateness (%(default)s)"
    )
    parser.add_argument(
        "--max-lead-seconds",
        type=int,
        help="ignore trades stamped this far after their arrival",
    )


def _table_option(parser: Parser) -> None:
    parser.add_argument("--target", required=True, help="folder of the table to write")


def _store_options(parser: Parser) -> None:
    parser.add_argument("--store", required=True, help="folder of the series store")
    parser.add_argument("--measurement", default=defaults.MEASUREMENT)


def _result_options(parser: Parser) -> None:
    parser.add_argument("--result", help="write all rows to this new Parquet folder")
    parser.add_argument("--rows", type=int, default=20, help="or else print this many")


def build_parser() -> Parser:
    """The parser of all commands."""
    parser = Parser(prog="tickweave", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument(
        "--conf",
        type=_pair,
        action="append",
        default=[],
        help="NAME=VALUE for the Spark session",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    jobs = commands.add_parser(
        "jobs", help="List the ready-made jobs, or describe one."
    )
    jobs.add_argument("name", nargs="?", choices=all_jobs(), metavar="name")

    def command(action: Callable, *option_groups: Callable[[Parser], None]) -> Parser:
        name = action.__name__.lstrip("_")
        text = action.__doc__
        subparser = commands.add_parser(name, help=text, description=text)
        subparser.set_defaults(action=action)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    ingest = command(_ingest, _table_option, _stream_options)
    ingest.add_argument(
        "--source", required=True, help="folder in which frame files land"
    )
    _topic_options(command(_relay, _feed_options, _stream_options), "--target")
    command(_quarantine, _feed_options, _table_option, _stream_options)
    resend = command(_resend, _subscription_options)
    resend.add_argument(
        "--source", required=True, help="folder of the quarantine table"
    )
    resend.add_argument(
        "--target", required=True, help="folder in which frame files land"
    )
    command(
        _summarize,
        _topic_options,
        _summary_options,
        _watermark_options,
        _stream_options,
    )
    chain = command(
        _chain, _feed_options, _summary_options, _watermark_options, _stream_options
    )
    _topic_options(chain, "--via")
    misdated = command(_misdated, _topic_options, _table_option, _stream_options)
    misdated.add_argument(
        "--max-lead-seconds", type=int, required=True, help="as for the summary"
    )

    view = command(_view, _topic_options, _table_option, _stream_options)
    view.add_argument("name", choices=[*_LIVE_TABLES, *_WINDOWED_VIEWS])
    turnover = command(_turnover, _topic_options, _table_option, _stream_options)
    turnover.add_argument(
        "--instruments", required=True, help="Parquet table of the listing"
    )
    latency = command(_latency, _topic_options, _table_option, _stream_options)
    latency.add_argument(
        "--frames", required=True, help="folder of Parquet files of feed frames"
    )

    command(_reprocess, _topic_options, _summary_options)
    read = command(_read, _store_options, _result_options)
    read.add_argument("--symbols", nargs="+", required=True)
    read.add_argument(
        "--start", type=_time, required=True, help="ISO time, UTC unless it says so"
    )
    read.add_argument(
        "--stop", type=_time, required=True, help="the first time left out"
    )
    command(_maintain, _store_options).add_argument("--keep-days", type=int, default=7)
    compact = command(_compact, _table_option)
    compact.add_argument(
        "name", choices=["series", "candles", "latest-trade", "silences"]
    )
    compact.add_argument("--source", required=True, help="folder of the store or table")
    recover = command(_recover, _result_options)
    recover.add_argument(
        "--source", required=True, help="checkpoint folder of the summary"
    )

    job = command(_job, _result_options)
    job.add_argument(
        "name", choices=all_jobs(), metavar="name", help="see the command 'jobs'"
    )
    job.add_argument("--data", required=True, help="folder of the input tables")
    job.add_argument(
        "--output", help="folder for the tables and models that the job stores"
    )
    return parser


def _stop_streams_on_signal(spark: SparkSession) -> None:
    """Let Ctrl-C and a request to terminate end the streams, after which the command returns."""

    def stop_streams() -> None:
        for stream in spark.streams.active:
            stream.stop()

    # The interrupted thread is in the middle of a call to Spark, so another one has to do it.
    for number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(number, lambda *_: threading.Thread(target=stop_streams).start())


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in the given session or in a new one."""
    args = build_parser().parse_args(argv)
    if args.command == "jobs":
        _print_jobs(args.name)
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tickweave").setLevel(logging.INFO)
    if spark is None:
        spark = build_session(f"tickweave {args.command}", args.master, dict(args.conf))
        if "checkpoint" in args and not args.drain:
            _stop_streams_on_signal(spark)
    args.action(spark, args)
