"""Readers for the gazetteer tables and the raw dump format.

Tables are read from a folder holding one Parquet dataset per table name.
Reads are lazy: Catalyst pushes the filters and column selections of each
query down into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland.schema import GAZETTEER_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `tables_dir`."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gazetteer dump with its 19 typed columns."""
    return read_table(spark, tables_dir, "gazetteer").select(
        *[F.col(f.name).cast(f.dataType) for f in GAZETTEER_SCHEMA.fields]
    )


def read_charter_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The charter-city list: (name, match_kind) with kind 'name' or 'alias'."""
    return read_table(spark, tables_dir, "charter_cities").select("name", "match_kind")


def read_gazetteer_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw dump: headerless UTF-8, tab-separated, 19 fields per line.

    Quoting is off, since the format defines none: a field that begins with a
    double quote is kept as written. Short lines are padded with NULL, extra
    fields are ignored, empty fields are NULL and a value that does not fit its
    type (a population of 'abc') becomes NULL.
    """
    return (
        spark.read.option("sep", "\t")
        .option("header", "false")
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .schema(GAZETTEER_SCHEMA)
        .csv(path)
    )


def as_dumped(gazetteer: DataFrame) -> DataFrame:
    """The values that a dump can hold: no tab or line break in a text, and no empty text but NULL."""
    texts = {
        f.name: F.nullif(F.translate(f.name, "\t\n\r", "   "), F.lit(""))
        for f in GAZETTEER_SCHEMA.fields
        if f.dataType.typeName() == "string"
    }
    return gazetteer.withColumns(texts)


def write_gazetteer_tsv(gazetteer: DataFrame, path: str) -> None:
    """Write records as a raw dump, one tab-separated line each, replacing earlier output.

    Numbers have full precision, NULL is an empty field, and there are no quotes.
    """
    fields = [F.coalesce(F.col(f.name).cast("string"), F.lit("")) for f in GAZETTEER_SCHEMA.fields]
    as_dumped(gazetteer).select(F.concat_ws("\t", *fields)).write.mode("overwrite").text(path)
