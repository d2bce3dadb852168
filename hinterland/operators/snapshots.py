"""Versions of the gazetteer: the dump reduced to one record per id, and the
dump merged with the daily modification and delete files.

Merging is last-writer-wins per id: every event gets an order key (file
date, changes before deletes within a day, line number, file name) and the
current record of an id is its event with the largest key, or its dump
record when no event touched it. That is one grouping by id with a partial
aggregation, not a replay of the days one after the other, so an id changed
in every file (or a hot group of copies) is combined map-side. Applying the
same files again gives the same table. `merge_dump` picks the newest dump record
in that same grouping, so that whole records are shuffled once only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.functions.text import parse_iso_date
from hinterland.schema import GAZETTEER_COLUMNS

CHANGE, DELETE = 0, 1


def _record():
    return F.struct(*[F.col(c) for c in GAZETTEER_COLUMNS])


def _newest_first():
    """The order of an id's dump records, see `latest_rows`."""
    days = F.datediff(parse_iso_date("modification_date"), F.lit(dt.date(1970, 1, 1)))
    pop = F.col("population").cast("decimal(20,0)")
    # The record is the last field of the ordering key, so one struct minimum
    # carries it without keeping a second copy in the aggregation buffer.
    return F.struct(
        days.isNull().alias("undated"),
        (-days).alias("days"),
        pop.isNull().alias("no_pop"),
        (-pop).alias("pop"),
        F.col("feature_code").alias("code"),
        _record().alias("r"),
    )


def latest_rows(gazetteer: DataFrame) -> DataFrame:
    """One record per geonameid: the newest by its modification date.

    The date counts only when it is a valid yyyy-MM-dd date; otherwise the
    record is older than any dated one. Ties go to the larger population
    (NULL lowest), then to the smallest feature_code (NULL first); rows still
    tied go to the smallest record, column by column in dump order (NULL
    first), so the choice never depends on the order rows arrive in.
    """
    return (
        gazetteer.groupBy("geonameid")
        .agg(F.min(_newest_first()).alias("_k"))
        .select(*[F.col(f"_k.r.{c}").alias(c) for c in GAZETTEER_COLUMNS])
    )


def change_events(changes: DataFrame) -> DataFrame:
    """Parsed, applicable change lines as events carrying their whole record."""
    return changes.select(
        "geonameid",
        F.col("file_date"),
        F.lit(CHANGE).alias("kind"),
        F.col("line_no"),
        F.col("file_name"),
        _record().alias("record"),
    )


def delete_events(deletes: DataFrame, record_type) -> DataFrame:
    """Delete rows as events with an empty record."""
    return deletes.select(
        "geonameid",
        F.col("file_date"),
        F.lit(DELETE).alias("kind"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast(record_type).alias("record"),
    )


def _events(changes: DataFrame, deletes: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Change and delete events up to `as_of`."""
    ch = change_events(changes)
    events = ch.unionByName(delete_events(deletes, ch.schema["record"].dataType))
    return events if as_of is None else events.filter(F.col("file_date") <= F.lit(as_of))


def _event_order():
    return F.struct("file_date", "kind", "line_no", "file_name")


def apply_events(base: DataFrame, changes: DataFrame, deletes: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The gazetteer after applying change and delete events to `base`.

    base: one record per id. changes: parsed change lines that passed every
    check (file_name, line_no, file_date and the 19 columns). deletes:
    (geonameid, file_date). Events after `as_of` are ignored.
    """
    start = base.select(
        "geonameid",
        F.lit(None).cast("date").alias("file_date"),
        F.lit(-1).alias("kind"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(None).cast("string").alias("file_name"),
        _record().alias("record"),
    )
    last = (
        start.unionByName(_events(changes, deletes, as_of))
        .groupBy("geonameid")
        .agg(F.max_by(F.struct("kind", "record"), _event_order()).alias("_e"))
        .filter(F.col("_e.kind") != DELETE)
    )
    return last.select(*[F.col(f"_e.record.{c}").alias(c) for c in GAZETTEER_COLUMNS])


def merge_dump(
    gazetteer: DataFrame, changes: DataFrame, deletes: DataFrame, as_of: dt.date | None = None
) -> DataFrame:
    """`apply_events` on the `latest_rows` of a dump, in a single grouping by id."""
    dump = gazetteer.select("geonameid", _newest_first().alias("_k"))
    rows = dump.unionByName(_events(changes, deletes, as_of), allowMissingColumns=True)
    # Dump rows have no kind and events no _k; either aggregate passes over the other's rows.
    event = F.when(F.col("kind").isNotNull(), _event_order())
    last = (
        rows.groupBy("geonameid")
        .agg(F.min("_k").alias("_k"), F.max_by(F.struct("kind", "record"), event).alias("_e"))
        .filter(F.col("_e").isNull() | (F.col("_e.kind") != DELETE))
        .select(F.when(F.col("_e").isNull(), F.col("_k.r")).otherwise(F.col("_e.record")).alias("r"))
    )
    return last.select(*[F.col(f"r.{c}").alias(c) for c in GAZETTEER_COLUMNS])
