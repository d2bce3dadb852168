"""Compare a hand-off file with freshly cleaned places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPARED = ("name", "population", "latitude", "longitude", "admin2_code")
TEXTS = ("name", "admin2_code")


def handoff_drift(in_file: DataFrame, fresh: DataFrame) -> DataFrame:
    """The places that a hand-off lacks, still holds, or shows with old values.

    Both inputs have one row per geonameid and the COMPARED columns. Returns a row
    for each place that isn't the same in both: geonameid, status ('missing' from
    the file, 'left_over' in it, or 'changed'), differs (the changed columns,
    comma-separated), file_population and fresh_population. Text is compared
    exactly, but an empty one equals NULL, as a text file can't tell them apart.
    """

    def side(places: DataFrame, name: str) -> DataFrame:
        values = [F.nullif(c, F.lit("")).alias(c) if c in TEXTS else F.col(c) for c in COMPARED]
        return places.select("geonameid", F.struct(*values).alias(name))

    both = side(in_file, "file").join(side(fresh, "fresh"), "geonameid", "full_outer")
    changed = [F.when(~F.col(f"file.{c}").eqNullSafe(F.col(f"fresh.{c}")), F.lit(c)) for c in COMPARED]
    status = (
        F.when(F.col("file").isNull(), F.lit("missing"))
        .when(F.col("fresh").isNull(), F.lit("left_over"))
        .when(F.coalesce(*changed).isNotNull(), F.lit("changed"))
    )
    return both.withColumn("status", status).where("status IS NOT NULL").select(
        "geonameid",
        "status",
        F.when(F.col("status") == "changed", F.concat_ws(",", *changed)).alias("differs"),
        F.col("file.population").alias("file_population"),
        F.col("fresh.population").alias("fresh_population"),
    )
