"""Sink for an external time-series database that accepts line protocol over HTTP, e.g. InfluxDB."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from itertools import batched
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import DataStreamWriter

from tickweave.operators.line_protocol import get_rejected_points, to_lines
from tickweave.plans.workspace import pin

_logger = logging.getLogger(__name__)

_TIMEOUT_SECONDS = 30


def _send_request(request: Request) -> None:
    urlopen(request, timeout=_TIMEOUT_SECONDS).close()


@dataclass(frozen=True)
class SeriesDatabase:
    """Writes points to ``url``, the full write endpoint including any bucket or database name.

    Each task posts its own partition. A failed request fails the task, which Spark then retries.
    The database keeps the last write per measurement, tag set and timestamp, so task retries and
    micro-batch replays are idempotent. ``send`` executes a single HTTP request.
    Points that cannot be encoded are counted in a warning and appended to ``rejects``, if set.
    """

    url: str
    token: str | None = field(default=None, repr=False)
    lines_per_request: int = 5_000
    send: Callable[[Request], None] = _send_request
    rejects: str | None = None

    def write(self, points_df: DataFrame) -> None:
        """Upsert points."""
        points_df = pin(points_df)
        to_lines(points_df).foreachPartition(self._poster())
        rejected_df = get_rejected_points(points_df)
        if rejected_count := rejected_df.count():
            _logger.warning(
                "%d points cannot be written as line protocol", rejected_count
            )
            if self.rejects:
                rejected_df.write.mode("append").parquet(self.rejects)

    def writer(self, points_df: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        """Return a streaming writer that upserts each micro-batch of points."""
        return points_df.writeStream.foreachBatch(
            lambda batch_df, _: self.write(batch_df)
        )

    def _poster(self) -> Callable[[Iterable[Row]], None]:
        url = self.url
        send = self.send
        lines_per_request = self.lines_per_request
        auth_headers = {"Authorization": f"Token {self.token}"} if self.token else {}

        def post_partition(rows: Iterable[Row]) -> None:
            for chunk in batched(rows, lines_per_request):
                body = "\n".join(row.line for row in chunk).encode()
                request = Request(
                    url, body, {"Content-Type": "text/plain; charset=utf-8"}
                )
                for name, value in auth_headers.items():
                    request.add_unredirected_header(name, value)
                send(request)

        return post_partition
