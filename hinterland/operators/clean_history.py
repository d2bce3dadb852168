"""The clean places of every day at once, as rows with the days on which they hold.

Cleaning a single day keeps, in a district with charter-city candidates, only the
most populous of them (see `hinterland.operators.cleaning`). Over time a district's
shield changes only on days on which one of its candidates begins or ends. The
sweep looks at those days only, merges them into spells with one shield, and cuts
the records' own intervals by the spells. The number of Spark jobs does not depend
on the number of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hinterland.operators.cleaning import CharterList, charter_matches, inhabited_predicate
from hinterland.schema import PLACE_COLUMNS

FIRST_DAY, LAST_DAY = dt.date(1600, 1, 1), dt.date(9999, 12, 31)

#: What the sweep needs to know of a record.
SWEEP_COLUMNS = [*PLACE_COLUMNS, "listed", "inhabited"]


def for_sweep(records: DataFrame, charter: CharterList) -> DataFrame:
    """Records (dump rows or change lines) with `listed` and `inhabited`, the two inputs of the shield rule."""
    return charter_matches(records, charter).withColumns(
        {"listed": F.col("matched_by").isNotNull(), "inhabited": F.coalesce(inhabited_predicate(), F.lit(False))}
    )


def clean_versions(versions: DataFrame) -> DataFrame:
    """The clean places with valid_from and valid_to, from record versions with SWEEP_COLUMNS."""
    places = versions.where("inhabited").select(
        *PLACE_COLUMNS,
        "listed",
        F.coalesce("valid_from", F.lit(FIRST_DAY)).alias("since"),
        F.coalesce("valid_to", F.lit(LAST_DAY)).alias("until"),
    )
    spells = _shield_spells(places.where("listed AND admin2_code IS NOT NULL"))
    shielded = places.join(spells, "admin2_code", "left").where(
        "began IS NULL OR (began < until AND ended > since AND (shield_id IS NULL OR shield_id = geonameid))"
    )
    since, until = F.greatest("since", "began"), F.least("until", "ended")
    return shielded.select(
        *PLACE_COLUMNS,
        F.when(since > F.lit(FIRST_DAY), since).alias("valid_from"),
        F.when(until < F.lit(LAST_DAY), until).alias("valid_to"),
    )


def _shield_spells(candidates: DataFrame) -> DataFrame:
    """Per district with candidates: admin2_code, shield_id (NULL while there is none), began and ended."""
    days = (
        candidates.select("admin2_code", F.explode(F.array("since", "until", F.lit(FIRST_DAY))).alias("began"))
        .where(F.col("began") < F.lit(LAST_DAY))
        .distinct()
    )
    rivals = candidates.select("admin2_code", "geonameid", "population", "since", "until")
    best = F.min_by("geonameid", F.struct(-F.col("population").cast("decimal(20,0)"), "geonameid"))
    shields = (
        days.join(rivals, "admin2_code")
        .where("since <= began AND until > began")
        .groupBy("admin2_code", "began")
        .agg(best.alias("shield_id"))
    )
    in_order = Window.partitionBy("admin2_code").orderBy("began")
    same = F.col("shield_id").eqNullSafe(F.lag("shield_id").over(in_order)) & (F.col("began") > F.lit(FIRST_DAY))
    return (
        days.join(shields, ["admin2_code", "began"], "left")
        .withColumn("same", same)
        .where("NOT same")
        .withColumn("ended", F.coalesce(F.lead("began").over(in_order), F.lit(LAST_DAY)))
        .select("admin2_code", "shield_id", "began", "ended")
    )
