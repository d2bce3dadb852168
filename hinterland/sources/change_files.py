"""Daily modification files: raw tab-separated lines into typed dump rows.

A line loses one trailing carriage return and splits on tabs. Fields map to
the 19 dump columns in order; missing fields are NULL, fields past the 19th
are ignored and empty fields are NULL. Quotes carry no meaning. Numbers are
parsed strictly (`hinterland.functions.text`), so malformed text becomes
NULL instead of an error.

Lines that cannot be applied go to a quarantine with the first reason that
holds: 'bad_id', 'too_few_fields', 'too_many_fields' or 'bad_number'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.functions.text import parse_decimal, parse_whole
from hinterland.schema import GAZETTEER_SCHEMA

FIELD_COUNT = len(GAZETTEER_SCHEMA.fields)

_NUMERIC = {
    "geonameid": lambda c: parse_whole(c, "bigint"),
    "latitude": parse_decimal,
    "longitude": parse_decimal,
    "population": lambda c: parse_whole(c, "bigint"),
    "elevation": lambda c: parse_whole(c, "int"),
}


def split_lines(changes: DataFrame) -> DataFrame:
    """Add `_f` (the fields of `line`) and `field_count`.

    The split is produced by a one-row generator on purpose: a filter on the
    fields (the quarantine test looks at five of them) cannot be pushed below
    a generator, so every line is split once instead of once per field the
    filter reads.
    """
    line = F.col("line")
    body = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    fields = F.split(body, "\t", -1)
    return changes.select("*", F.explode(F.array(fields)).alias("_f")).withColumn("field_count", F.size("_f"))


def _raw(i: int):
    # Fields past the end are NULL; an empty field is NULL.
    v = F.get(F.col("_f"), i)
    return F.when(v != "", v)


def typed_columns() -> list:
    out = []
    for i, field in enumerate(GAZETTEER_SCHEMA.fields):
        raw = _raw(i)
        parse = _NUMERIC.get(field.name)
        out.append((parse(raw) if parse else raw).cast(field.dataType).alias(field.name))
    return out


def _reason():
    id_raw = _raw(0)
    bad_number = F.lit(False)
    for i, field in enumerate(GAZETTEER_SCHEMA.fields):
        if field.name in _NUMERIC and field.name != "geonameid":
            raw = _raw(i)
            bad_number = bad_number | (raw.isNotNull() & _NUMERIC[field.name](raw).isNull())
    return (
        F.when(_NUMERIC["geonameid"](id_raw).isNull(), F.lit("bad_id"))
        .when(F.col("field_count") < FIELD_COUNT, F.lit("too_few_fields"))
        .when(F.col("field_count") > FIELD_COUNT, F.lit("too_many_fields"))
        .when(bad_number, F.lit("bad_number"))
    )


def parse_change_lines(changes: DataFrame) -> DataFrame:
    """Typed rows of every line whose id parses.

    Columns: file_name, line_no, file_date, field_count and the 19 dump
    columns. Lines without a usable id are left to `quarantine`.
    """
    split = split_lines(changes)
    return (
        split.select("file_name", "line_no", "file_date", "field_count", *typed_columns())
        .filter(F.col("geonameid").isNotNull())
    )


def quarantine(changes: DataFrame) -> DataFrame:
    """Lines that cannot be applied: file_name, line_no, line (unchanged), reason."""
    return (
        split_lines(changes)
        .withColumn("reason", _reason())
        .filter(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason")
    )


def applicable_changes(changes: DataFrame) -> DataFrame:
    """Parsed rows of the lines that pass every check, in one pass over the lines."""
    split = split_lines(changes)
    return (
        split.withColumn("_reason", _reason())
        .filter(F.col("_reason").isNull())
        .select("file_name", "line_no", "file_date", "field_count", *typed_columns())
    )
