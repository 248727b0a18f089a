"""The CRM's API as Spark data sources: tables that send only the requests a query needs.

``register`` makes two formats known to a session, bound to a client:

- ``crm_search`` has the search pages of a range of days, a partition for each.
  A filter on ``search_day`` reaches the source, so days outside it are never asked for.
- ``crm_events`` is a stream of the change feed. Its offsets are places in
  the feed, which Spark keeps in the checkpoint, so a restarted query asks
  only for what it has not landed.

Both need ``spark.sql.python.filterPushdown.enabled`` to be true, without which
Spark refuses sources that take filters.
"""

from __future__ import annotations

import datetime as dt
import json
import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from types import SimpleNamespace
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from sluice.session import ship_package
from sluice.sources.http import SEARCH_LOG_SCHEMA, Client, search_day

SEARCH_FORMAT = "crm_search"
EVENTS_FORMAT = "crm_events"
EVENTS_SCHEMA = ("event_id string, published_at string, changed_at string, object_type string, object_id string, lead_id string, "
                 "action string, data string")

_COMPARISONS: dict[type, Callable] = {
    EqualTo: operator.eq, GreaterThan: operator.gt, GreaterThanOrEqual: operator.ge, LessThan: operator.lt, LessThanOrEqual: operator.le,
    In: lambda day, days: day in days,
}


class FetchError(RuntimeError):
    """A request of a stream failed for good; the batch is asked for again after a restart."""


@dataclass
class Day(InputPartition):
    """One local day to search."""

    day: dt.date


class SearchReader(DataSourceReader):
    def __init__(self, client: Client, options: dict[str, str]):
        self.client, self.options = client, options
        first, last = (dt.date.fromisoformat(options[k]) for k in ("start_date", "end_date"))
        self.days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Keep the days that fit; hand back what Spark has to check itself."""
        for f in filters:
            compare = _COMPARISONS.get(type(f))
            if compare is None or f.attribute != ("search_day",):
                yield f
            else:
                self.days = [day for day in self.days if compare(day, f.value)]

    def partitions(self) -> list[Day]:
        return [Day(day) for day in self.days]

    def read(self, partition: Day | None) -> Iterator[tuple]:
        if partition is None:  # Spark reads nothing this way when no day is left.
            return
        zone = ZoneInfo(self.options.get("time_zone", "UTC"))
        start, end = (dt.datetime.combine(partition.day + dt.timedelta(days=i), dt.time(), zone).astimezone(dt.timezone.utc) for i in (0, 1))
        key = SimpleNamespace(run_id=int(self.options.get("run_id", 0)), search_day=partition.day, day_start_utc=start, day_end_utc=end,
                              search_page_size=int(self.options.get("page_size", 200)), max_pages=int(self.options.get("max_pages", 500)))
        for row in search_day(self.client, key):
            yield tuple(row.get(name) for name in SEARCH_LOG_SCHEMA.names)


@dataclass
class Slice(InputPartition):
    """Events published after ``start``, up to and including ``end``, in microseconds."""

    start: int
    end: int


def _instant(micros: int) -> str:
    return (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)).isoformat()


class EventsReader(DataSourceStreamReader):
    """Offsets are publishing times. A batch is cut into slices of time that tasks fetch side by side."""

    def __init__(self, client: Client, options: dict[str, str]):
        self.client, self.options = client, options

    @staticmethod
    def _micros(moment: dt.datetime) -> int:
        return (moment.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)

    def initialOffset(self) -> dict:
        return {"published_at": self._micros(dt.datetime.fromisoformat(self.options["since"]))}

    def latestOffset(self) -> dict:
        """Now, less the time after which the feed shows nothing earlier any more."""
        return {"published_at": self._micros(self.client.clock()) - int(float(self.options.get("settle_s", 60)) * 1_000_000)}

    def partitions(self, start: dict, end: dict) -> list[Slice]:
        first, last = start["published_at"], end["published_at"]
        n = max(1, min(int(self.options.get("slices", 8)), (last - first) // 60_000_000))
        cuts = [first + (last - first) * i // n for i in range(n + 1)]
        return [Slice(a, b) for a, b in zip(cuts, cuts[1:], strict=False) if a < b]

    def read(self, partition: Slice | None) -> Iterator[tuple]:
        if partition is None:
            return
        cursor = None
        while True:
            params = {"date_updated__gt": _instant(partition.start), "date_updated__lte": _instant(partition.end),
                      "_limit": int(self.options.get("page_size", 50)), **({"_cursor": cursor} if cursor else {})}
            *_, last = self.client.attempts({"start": partition.start, "cursor": cursor}, "GET", "event/", params)
            if last["status"] != 200:
                raise FetchError(f"events after {_instant(partition.start)}: status {last['status']}")
            page = json.loads(last["body"])
            for event in page["data"]:
                data = event.get("data")
                yield (event.get("id"), event.get("date_updated"), event.get("date_created"), event.get("object_type"), event.get("object_id"),
                       event.get("lead_id"), event.get("action"), None if data is None else json.dumps(data, ensure_ascii=False))
            cursor = page.get("cursor_next")
            if not cursor:
                return


def register(spark: SparkSession, client: Client) -> None:
    """Make ``crm_search`` and ``crm_events`` known to the session, asking through ``client``."""
    ship_package(spark)

    class Search(DataSource):
        @classmethod
        def name(cls) -> str:
            return SEARCH_FORMAT

        def schema(self):
            return SEARCH_LOG_SCHEMA

        def reader(self, schema):
            return SearchReader(client, self.options)

    class Events(DataSource):
        @classmethod
        def name(cls) -> str:
            return EVENTS_FORMAT

        def schema(self) -> str:
            return EVENTS_SCHEMA

        def streamReader(self, schema):
            return EventsReader(client, self.options)

    spark.dataSource.register(Search)
    spark.dataSource.register(Events)
