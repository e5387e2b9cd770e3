"""Serve batches of dashboard queries against the stored time series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    exists,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    timestamp_micros,
    unix_micros,
)

from tickweave import defaults
from tickweave.functions.clock import HOUR_US, SECOND_US, bucket_index, floor_timestamp
from tickweave.operators.series import (
    POINT_FIELDS,
    POINT_KEY,
    filter_valid_points,
    get_latest_points,
)
from tickweave.plans.sizing import lookup_join
from tickweave.plans.workspace import pin

_HOURS_PER_SPAN = 512


def _hour_bucket(epoch_us: Column) -> Column:
    return bucket_index(epoch_us, HOUR_US)


def _span_bucket(hour: Column) -> Column:
    return bucket_index(hour, _HOURS_PER_SPAN)


def _request_hour_bounds() -> tuple[Column, Column]:
    return _hour_bucket(unix_micros("range_start")), _hour_bucket(
        unix_micros("range_stop") - 1
    )


def _explode_request_spans(requests: DataFrame) -> DataFrame:
    """Explode each valid request into one row per ``symbol`` and overlapping ``span`` of hours."""
    first_hour, last_hour = _request_hour_bounds()
    return (
        requests.filter(col("range_start") < col("range_stop"))
        .withColumn("symbol", explode(array_distinct("symbols")))
        .withColumn(
            "span", explode(sequence(_span_bucket(first_hour), _span_bucket(last_hour)))
        )
        .drop("symbols")
    )


def get_requested_points(write_log: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the latest revision of each point in the requested series and hours.

    The log is scanned once over the requests' overall time range. Unrequested writes are filtered
    out before the shuffle that resolves revisions.
    """
    valid_requests = requests.filter(col("range_start") < col("range_stop"))
    bounds = valid_requests.agg(
        F.min(unix_micros("range_start")), F.max(unix_micros("range_stop"))
    )
    start, stop = (timestamp_micros(lit(bound or 0)) for bound in bounds.first())

    first_hour, last_hour = _request_hour_bounds()
    span_start = col("span") * _HOURS_PER_SPAN
    hour_range = array(
        greatest(first_hour, span_start), least(last_hour, span_start + _HOURS_PER_SPAN)
    )
    join_keys = ["measurement", "symbol", "span"]
    per_span = _explode_request_spans(requests).groupBy(join_keys)
    requested_ranges = per_span.agg(collect_set(hour_range).alias("asked"))

    time = col("point_time")
    hour = _hour_bucket(unix_micros(time))
    writes = write_log.filter((time >= start) & (time < stop)).withColumn(
        "span", _span_bucket(hour)
    )
    is_requested = exists(
        "asked", lambda interval: hour.between(interval[0], interval[1])
    )
    points = get_latest_points(
        lookup_join(writes, requested_ranges, join_keys).filter(is_requested)
    )
    return pin(points.select(*POINT_KEY, *POINT_FIELDS))


def _explode_request_hours(points: DataFrame, requests: DataFrame) -> DataFrame:
    """Explode each request into one row per symbol and requested ``hour`` that has points.

    Empty hours are skipped, so even for very wide ranges the cost mostly depends on the result size.
    """
    per_span = points.groupBy(
        "measurement", "symbol", _span_bucket(col("hour")).alias("span")
    )
    stored_hours = per_span.agg(collect_set("hour").alias("hours"))
    first_hour, last_hour = _request_hour_bounds()
    return (
        lookup_join(
            _explode_request_spans(requests),
            stored_hours,
            ["measurement", "symbol", "span"],
        )
        .withColumn(
            "hour",
            explode(
                F.filter("hours", lambda hour: hour.between(first_hour, last_hour))
            ),
        )
        .drop("span", "hours")
    )


def _join_requests_to_points(points: DataFrame, requests: DataFrame) -> DataFrame:
    """Join requests to their points by series and hour.

    Without the hour in the join key, every request for a popular symbol would match its full
    history. Requests are the lookup side of the join, so a hot hour is spread across many tasks.
    """
    time = col("point_time")
    bucketed_points = points.select(
        *POINT_KEY, *POINT_FIELDS, _hour_bucket(unix_micros(time)).alias("hour")
    )
    request_hours = _explode_request_hours(bucketed_points, requests)
    return lookup_join(
        bucketed_points, request_hours, ["measurement", "symbol", "hour"]
    ).filter((time >= col("range_start")) & (time < col("range_stop")))


def read_ranges(points: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the points for each request's measurement and symbols in ``[range_start, range_stop)``."""
    return _join_requests_to_points(points, requests).select(
        "request_id", "symbol", "point_time", *POINT_FIELDS
    )


def read_charts(
    points: DataFrame,
    requests: DataFrame,
    min_step_seconds: int = defaults.WINDOW_SECONDS,
) -> DataFrame:
    """Downsample each request's points to the first, last, min and max price per requested step.

    These four values are enough to render one pixel column of a line chart exactly.
    """
    step_us = greatest("step_seconds", lit(min_step_seconds)).cast("long") * SECOND_US
    return (
        filter_valid_points(_join_requests_to_points(points, requests))
        .groupBy(
            "request_id",
            "symbol",
            floor_timestamp("point_time", step_us).alias("bucket_start"),
        )
        .agg(
            count("*").alias("n_points"),
            F.sum("total_quantity").alias("total_quantity"),
            min_by("average_price", "point_time").alias("first_price"),
            max_by("average_price", "point_time").alias("last_price"),
            F.min("average_price").alias("low_price"),
            F.max("average_price").alias("high_price"),
        )
    )
