"""How many different places changed in any period, from small daily summaries.

Each country and day has one sketch of the ids that its change lines name. A
period's sketches merge into one, and an id that changed on several days counts
once. The change files are not read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Binary logarithm of a sketch's registers: a standard error of 0.8 percent.
SKETCH_SIZE = 14


def store_daily_sketches(records: DataFrame, path: str) -> None:
    """Store the sketches of the days in `records` (geonameid, country_code, file_date).

    Days that are stored already and come again are replaced, others stay as they are.
    """
    sketches = records.groupBy("country_code", "file_date").agg(
        F.hll_sketch_agg("geonameid", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    writer = sketches.repartition("file_date").write.partitionBy("file_date")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_daily_sketches(spark: SparkSession, path: str) -> DataFrame:
    """The stored sketches: country_code, file_date and sketch."""
    return spark.read.schema("country_code string, sketch binary, file_date date").parquet(path)


def changed_places(sketches: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per country, about how many different places changed from `first_day` to `last_day`."""
    period = sketches.where(F.col("file_date").between(F.lit(first_day), F.lit(last_day)))
    return period.groupBy("country_code").agg(_estimate())


def changed_places_each_period(sketches: DataFrame, first_day: dt.date, last_day: dt.date, days: int = 7) -> DataFrame:
    """The same for every period of `days` days that ends from `first_day` to `last_day`: last_day first."""
    ends = F.sequence("file_date", F.least(F.date_add("file_date", days - 1), F.lit(last_day)))
    within = sketches.where(F.col("file_date") <= F.lit(last_day)).select(
        F.explode(ends).alias("last_day"), "country_code", "sketch"
    )
    return within.where(F.col("last_day") >= F.lit(first_day)).groupBy("last_day", "country_code").agg(_estimate())


def _estimate():
    return F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("changed_places")
