"""Fetching whole-market daily responses with a Python data source.

One input partition per requested date; each is fetched on an executor by the injected ``fetch(date)``
callable, which returns the response text (for example an HTTP GET against the market-data API, with the
credentials held by the caller). A failed fetch raises and fails the read. Rows have the shape of the
landed ``bar_responses`` table, so every market job reads either.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RESPONSE_SCHEMA = "asof date, fetched_at timestamp_ntz, page int, payload string"
MARKET_ZONE = "America/New_York"
LOOKBACK_DAYS = 5


def recent_dates(today: dt.date | None = None, days: int = LOOKBACK_DAYS) -> list[dt.date]:
    """The market dates a nightly load requests: today in New York and the days before it."""
    today = today or dt.datetime.now(ZoneInfo(MARKET_ZONE)).date()
    return [today - dt.timedelta(days=i) for i in range(days)]


def market_responses(spark: SparkSession, fetch: Callable[[str], str],
                     dates: list[dt.date] | None = None) -> DataFrame:
    """Responses for ``dates`` (default: ``recent_dates()``), one row per date, fetched in parallel.

    ``fetch`` is shipped to the executors, so it must be importable there or picklable by value.
    """
    days = [str(d) for d in (dates or recent_dates())]

    class Reader(DataSourceReader):
        def partitions(self):
            return [InputPartition(day) for day in days]

        def read(self, partition) -> Iterator[tuple]:
            fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            yield (dt.date.fromisoformat(partition.value), fetched_at, 0, fetch(partition.value))

    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return "kestrel_market_responses"

        def schema(self) -> str:
            return RESPONSE_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return Reader()

    spark.dataSource.register(Source)
    return spark.read.format("kestrel_market_responses").load()
