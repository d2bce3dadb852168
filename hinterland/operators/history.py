"""Records with the days on which they were valid.

The dump and the daily files become one row per version of a record. A version
holds from `valid_from` (NULL: from the beginning) until the day before
`valid_to` (NULL: to this day), so the gazetteer of any day is a filter.

Events are first reduced to one per id and day, by a partial aggregation. What
is then put in order for an id is no more than one row per day, however often
the id occurs in the files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hinterland.operators.snapshots import CHANGE, DELETE
from hinterland.schema import GAZETTEER_COLUMNS


def last_event_per_day(
    changes: DataFrame, deletes: DataFrame, columns: Sequence[str] = GAZETTEER_COLUMNS
) -> DataFrame:
    """What each day's files made of each id: geonameid, file_date, deleted and `columns`.

    A delete counts after the day's changes; of several change lines the last counts.
    """
    values = [c for c in columns if c != "geonameid"]
    written = changes.select(
        "geonameid", "file_date", F.lit(CHANGE).alias("kind"), "line_no", "file_name", F.struct(*values).alias("record")
    )
    removed = deletes.select("geonameid", "file_date", F.lit(DELETE).alias("kind"))
    last = F.max_by(F.struct("kind", "record"), F.struct("kind", "line_no", "file_name")).alias("last")
    return (
        written.unionByName(removed, allowMissingColumns=True)
        .groupBy("geonameid", "file_date")
        .agg(last)
        .select("geonameid", "file_date", (F.col("last.kind") == DELETE).alias("deleted"), "last.record.*")
    )


def record_versions(base: DataFrame, events: DataFrame, columns: Sequence[str] = GAZETTEER_COLUMNS) -> DataFrame:
    """Every version of every record: `columns`, valid_from and valid_to.

    base: the starting records, one per id. events: as `last_event_per_day`
    returns them. A change that alters nothing still starts a version; a delete
    only ends one.
    """
    following = F.lead("file_date").over(Window.partitionBy("geonameid").orderBy("file_date"))
    later = events.withColumn("valid_to", following).where(~F.col("deleted"))
    first = events.groupBy("geonameid").agg(F.min("file_date").alias("valid_to"))
    start = base.join(first, "geonameid", "left").withColumn("valid_from", F.lit(None).cast("date"))
    kept = [*columns, "valid_from", "valid_to"]
    return start.select(*kept).unionByName(later.withColumnRenamed("file_date", "valid_from").select(*kept))


def holding(versions: DataFrame, day: dt.date | None = None) -> DataFrame:
    """The versions that hold on `day`, or at the end of all files, without their dates."""
    if day is None:
        held = versions.where(F.col("valid_to").isNull())
    else:
        started = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(day))
        held = versions.where(started & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))
    return held.drop("valid_from", "valid_to")
