"""The text hand-off of cleaned places: write it, read it back, and account
for every line the reload discards.

The hand-off is CSV with a header, every field text. District codes stay
text so leading zeros survive, and numbers are written in full precision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hinterland.functions.text import DECIMAL_NUMBER, parse_whole_decimal
from hinterland.schema import GAZETTEER_SCHEMA, PLACE_COLUMNS

TEXT_COLUMNS = list(PLACE_COLUMNS)


def write_places_csv(
    places: DataFrame, path: str, columns: Sequence[str] = PLACE_COLUMNS, by: Sequence[str] = ()
) -> None:
    """Write places as one folder of CSV part files with a header, replacing old output.

    With `by`, each value of those columns gets a folder of its own.
    """
    (
        places.select(*columns)
        .write.mode("overwrite")
        .partitionBy(*by)
        .option("header", "true")
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_places_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a hand-off folder as text columns plus `line_no`, the file position.

    line_no increases with the part number of the file (part-00000, part-00001
    ...) and with the position inside it, so "first line" keeps its meaning
    across part files. A part file may be read in several splits: a split's
    lines count from its byte offset, which no earlier line can reach.
    """
    schema = ", ".join(f"`{c}` string" for c in TEXT_COLUMNS)
    part = F.regexp_extract(F.col("_metadata.file_name"), r"^part-([0-9]+)", 1)
    part_no = F.coalesce(F.when(part != "", part.cast("bigint")), F.lit(0))
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return (
        spark.read.option("header", "true")
        .option("escape", '"')
        .schema(schema)
        .csv(path)
        .withColumn("line_no", part_no * F.lit(1 << 40) + F.col("_metadata.file_block_start") + within)
    )


def read_written_places(spark: SparkSession, path: str, columns: Sequence[str] = PLACE_COLUMNS) -> DataFrame:
    """The typed rows of a hand-off that `write_places_csv` wrote, unchanged and with repeated rows."""
    schema = T.StructType([GAZETTEER_SCHEMA[c] for c in columns])
    return spark.read.option("header", "true").option("escape", '"').schema(schema).csv(path)


def _decimal(text):
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def _parsed(exports: DataFrame) -> DataFrame:
    return exports.select(
        F.col("line_no"),
        F.col("geonameid").alias("id_text"),
        F.col("population").alias("pop_text"),
        parse_whole_decimal(F.trim("geonameid")).alias("geonameid"),
        "name",
        parse_whole_decimal(F.trim("population")).alias("population"),
        _decimal(F.col("latitude")).alias("latitude"),
        _decimal(F.col("longitude")).alias("longitude"),
        "feature_code",
        "feature_class",
        "admin2_code",
    )


def _first_lines(parsed: DataFrame) -> DataFrame:
    row = F.struct(*[F.col(c) for c in ["line_no", "name", "population", "latitude", "longitude",
                                         "feature_code", "feature_class", "admin2_code"]])
    return (
        parsed.filter(F.col("geonameid").isNotNull())
        .groupBy("geonameid")
        .agg(F.min_by(row, F.col("line_no")).alias("_r"))
        .select("geonameid", "_r.*")
    )


def reload_places(exports: DataFrame) -> DataFrame:
    """Typed places, one per id, from hand-off lines (all fields text plus line_no).

    Numbers are parsed after trimming blanks; a population must be a whole
    number ('1234.0' and '1.5e5' are whole). Rows whose id is not a whole
    number are dropped; per id only its first line counts, and the id yields
    no row when that line lacks a population. Missing coordinates stay NULL.
    """
    first = _first_lines(_parsed(exports))
    return first.filter(F.col("population").isNotNull()).select(*PLACE_COLUMNS)


def reload_rejects(exports: DataFrame) -> DataFrame:
    """Hand-off lines the reload discards: line_no, geonameid, population (text), reason.

    reason is the first that holds of 'bad_id', 'repeated_id' (an earlier
    line has the same id) and 'missing_population'.
    """
    parsed = _parsed(exports)
    first = (
        parsed.filter(F.col("geonameid").isNotNull())
        .groupBy("geonameid")
        .agg(F.min("line_no").alias("_first"))
    )
    reason = (
        F.when(F.col("geonameid").isNull(), F.lit("bad_id"))
        .when(F.col("line_no") > F.col("_first"), F.lit("repeated_id"))
        .when(F.col("population").isNull(), F.lit("missing_population"))
    )
    return (
        parsed.join(first, "geonameid", "left")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(
            "line_no",
            F.col("id_text").alias("geonameid"),
            F.col("pop_text").alias("population"),
            "reason",
        )
    )


def read_places(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Typed places, one per id, from the first hand-off folder in `paths` that exists.

    A missing folder moves on to the next path; any other read error, or no
    path existing at all, raises instead of returning an empty table.
    """
    for path in paths:
        try:
            exports = read_places_csv(spark, path)
            exports.schema  # resolves the path now, so a missing folder is caught here
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e.getCondition() or e):
                continue
            raise
        return reload_places(exports)
    raise FileNotFoundError(f"no hand-off folder found among {list(paths)}")
