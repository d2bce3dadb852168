"""Schemas of the gazetteer dump and of the tables derived from it."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 tab-separated fields of a gazetteer dump record, in file order.
GAZETTEER_SCHEMA = T.StructType(
    [
        T.StructField("geonameid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("asciiname", T.StringType()),
        T.StructField("alternatenames", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("feature_class", T.StringType()),
        T.StructField("feature_code", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("cc2", T.StringType()),
        T.StructField("admin1_code", T.StringType()),
        T.StructField("admin2_code", T.StringType()),
        T.StructField("admin3_code", T.StringType()),
        T.StructField("admin4_code", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("elevation", T.IntegerType()),
        T.StructField("dem", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("modification_date", T.StringType()),
    ]
)

GAZETTEER_COLUMNS = [f.name for f in GAZETTEER_SCHEMA.fields]

# Columns of a cleaned place, in the order of the hand-off file.
PLACE_COLUMNS = [
    "geonameid",
    "name",
    "population",
    "latitude",
    "longitude",
    "feature_code",
    "feature_class",
    "admin2_code",
]

# A hand-off of several countries names the country first.
COUNTRY_PLACE_COLUMNS = ["country_code", *PLACE_COLUMNS]

PLACE_SCHEMA = T.StructType([GAZETTEER_SCHEMA[c] for c in PLACE_COLUMNS])

# Columns of a place entering the catchment assignment.
ASSIGNABLE_COLUMNS = ["geonameid", "name", "population", "latitude", "longitude", "admin2_code"]
