"""Keep a stored clean-places table current as daily files arrive.

The table holds every clean place with the days on which it was valid, so it can
be read as of any day. Cleaning is local to a district: the shield rule only
compares records of the same district, and a record without a district stands
alone. New files therefore only change the districts that their records were in,
from the files' first day on.

An update takes all new days at once, in a number of jobs that does not depend on
how many they are:

1. a mark of each day's lines tells which days are new or were delivered again
   with other lines; the first of them is where the update starts;
2. the days' last event per id is stored (`events`);
3. the districts that these ids were or are in from that day on are stored (`scope`);
4. those districts' clean places from that day on are stored (`clean`).

For a district, the newest update whose scope holds it counts from its first day
on; before that day, and for all other districts, earlier updates count. The first
update, and every REBUILD_EVERY-th after it, covers everything, which bounds what
has to be read. An update counts once its last file (`days`) is written; a stopped
one is done again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland.operators.clean_history import FIRST_DAY, LAST_DAY, SWEEP_COLUMNS, clean_versions, for_sweep
from hinterland.operators.cleaning import CharterList
from hinterland.operators.history import holding, last_event_per_day, record_versions
from hinterland.schema import PLACE_COLUMNS
from hinterland.sources.change_files import applicable_changes
from hinterland.sources.shared_state import committed

REBUILD_EVERY = 30


class CleanPlacesTable:
    """A clean-places table in `table_dir`, which starts from `start` (one record per id)."""

    def __init__(self, spark: SparkSession, table_dir: str, start: DataFrame, charter: CharterList):
        self.spark = spark
        self.table_dir = table_dir
        self.start = start
        self.charter = charter

    def _path(self, part: str, update: int | None = None) -> str:
        return os.path.join(self.table_dir, part, *([] if update is None else [str(update)]))

    def _read(self, part: str, update: int | None = None) -> DataFrame:
        return self.spark.read.parquet(self._path(part, update))

    def _written(self, df: DataFrame, part: str, update: int | None = None) -> DataFrame:
        df.write.mode("overwrite").parquet(self._path(part, update))
        return self._read(part, update)

    def _updates(self) -> list[tuple[int, dt.date]]:
        """Number and first day of the updates that count, the first of which covers everything."""
        number, found = 0, []
        while committed(self.spark, self._path("days", number)):
            first = self._read("days", number).select("since").first()[0]
            found = [(number, first)] if first == FIRST_DAY else [*found, (number, first)]
            number += 1
        return found

    def current(self, as_of: dt.date | None = None) -> DataFrame:
        """The clean places after all files, or as of the end of day `as_of`."""
        updates = [(n, since) for n, since in self._updates() if as_of is None or since <= as_of]
        whole = updates[0][0]
        rows = self._read("clean", whole).withColumn("update", F.lit(whole))
        if len(updates) > 1:
            scope = self._numbered("scope", updates[1:])
            rows = rows.unionByName(self._numbered("clean", updates[1:]))
            newest = scope.groupBy("key").agg(F.max("update").alias("newest"))
            rows = rows.withColumn("key", _key()).join(newest, "key", "left")
            rows = rows.where(F.col("update") == F.coalesce("newest", F.lit(whole)))
        return holding(rows.select(*PLACE_COLUMNS, "valid_from", "valid_to"), as_of)

    def _numbered(self, part: str, updates: list[tuple[int, dt.date]]) -> DataFrame:
        read = None
        for number, _ in updates:
            rows = self._read(part, number).withColumn("update", F.lit(number))
            read = rows if read is None else read.unionByName(rows)
        return read

    def _events(self, updates: list[tuple[int, dt.date]]) -> DataFrame:
        """Every day's events, each from the newest update that holds the day."""
        events, until = None, LAST_DAY
        for number, since in reversed(updates):
            rows = self._read("events", number).where(F.col("file_date") < F.lit(until))
            events = rows if events is None else events.unionByName(rows)
            until = min(until, since)
        return events

    def update(self, changes: DataFrame, deletes: DataFrame) -> None:
        """Apply the days in these files that are new or differ from what was applied before.

        changes: file_name, line_no, file_date and line; deletes: geonameid and
        file_date. Days that the files don't hold stay as they are.
        """
        updates = self._updates()
        marks = _day_marks(changes, deletes)
        number = 0
        if updates:
            number = updates[-1][0] + 1
            before = self._read("days", number - 1).select("file_date", F.col("mark").alias("old")).dropna()
            marks = marks.join(before, "file_date", "full_outer")
        else:
            marks = marks.withColumn("old", F.lit(None).cast("long"))
        days = marks.collect()  # one row per calendar day
        new = [r["file_date"] for r in days if r["mark"] is not None and r["mark"] != r["old"]]
        if updates and not new:
            return

        events = self._day_events(changes, deletes, new)
        if updates:
            kept = self._events(updates).where((F.col("file_date") >= F.lit(min(new))) & ~F.col("file_date").isin(new))
            events = events.unionByName(kept)
        if updates and len(updates) < REBUILD_EVERY:
            since = min(new)
            self._update_since(since, number, updates, self._written(events, "events", number))
        else:
            since = FIRST_DAY
            if updates:
                events = events.unionByName(self._events(updates).where(F.col("file_date") < F.lit(min(new))))
            else:
                base = for_sweep(self.start, self.charter).where("inhabited").select(*SWEEP_COLUMNS)
                self._written(base, "base")
            versions = record_versions(self._read("base"), self._written(events, "events", number), SWEEP_COLUMNS)
            self._written(clean_versions(versions), "clean", number)

        applied = [(r["file_date"], r["old"] if r["mark"] is None else r["mark"], since) for r in days]
        # A row without a day keeps the first day even where there are no files at all.
        applied.append((None, None, since))
        schema = "file_date date, mark long, since date"
        self._written(self.spark.createDataFrame(applied, schema).coalesce(1), "days", number)

    def _day_events(self, changes: DataFrame, deletes: DataFrame, days: list[dt.date]) -> DataFrame:
        wanted = F.col("file_date").isin(days) if days else F.lit(False)
        lines = for_sweep(applicable_changes(changes.where(wanted)), self.charter)
        return last_event_per_day(lines, deletes.where(wanted), SWEEP_COLUMNS)

    def _update_since(self, since: dt.date, number: int, updates: list[tuple[int, dt.date]], events: DataFrame) -> None:
        """Store the districts that changed on or after `since`, and their clean places from then on."""
        base, old = self._read("base"), self._events(updates)
        now = old.where(F.col("file_date") < F.lit(since)).unionByName(events)
        touched = events.select("geonameid").union(
            old.where(F.col("file_date") >= F.lit(since)).select("geonameid")
        ).distinct()

        def places_of(ids: DataFrame, all_events: DataFrame) -> DataFrame:
            own = all_events.join(ids, "geonameid", "left_semi")
            versions = record_versions(base.join(ids, "geonameid", "left_semi"), own, SWEEP_COLUMNS)
            # A version that ends on the first day leaves its district on that day.
            recent = F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(since))
            return versions.where(recent & F.col("inhabited")).select(_key().alias("key"))

        scope = self._written(places_of(touched, old).union(places_of(touched, now)).distinct(), "scope", number)
        versions = record_versions(base, now, SWEEP_COLUMNS).where(
            F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(since))
        )
        versions = versions.withColumn("key", _key()).join(scope, "key", "left_semi").drop("key")
        self._written(clean_versions(versions), "clean", number)


def _key():
    """The district of a place; a place without one is its own."""
    return F.coalesce(F.concat(F.lit("d:"), F.col("admin2_code")), F.concat(F.lit("i:"), F.col("geonameid")))


def _day_marks(changes: DataFrame, deletes: DataFrame) -> DataFrame:
    """Per day, a number that changes when its lines or deletes do: file_date, mark."""
    rows = changes.select("file_date", F.xxhash64("file_name", "line_no", "line").alias("row")).union(
        deletes.select("file_date", F.xxhash64(F.lit("delete"), "geonameid").alias("row"))
    )
    total = F.sum(F.pmod("row", F.lit(1 << 40)))
    return rows.groupBy("file_date").agg(F.xxhash64(F.count(F.lit(1)), total).alias("mark"))


def clean_incrementally(
    spark: SparkSession,
    table_dir: str,
    start: DataFrame,
    changes: DataFrame,
    deletes: DataFrame,
    charter: CharterList,
) -> CleanPlacesTable:
    """Bring the table in `table_dir` up to date with every day present in the files."""
    table = CleanPlacesTable(spark, table_dir, start, charter)
    table.update(changes, deletes)
    return table
