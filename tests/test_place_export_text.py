from hinterland.functions.text import parse_whole_decimal
from hinterland.schema import PLACE_COLUMNS
from hinterland.sources.place_export import read_places_csv, write_places_csv


def test_outer_blanks_survive_the_round_trip(spark, scratch):
    row = {c: "1" for c in PLACE_COLUMNS} | {"name": "  Foo ", "admin2_code": " 02"}
    write_places_csv(spark.createDataFrame([row]), f"{scratch}/out")
    back = read_places_csv(spark, f"{scratch}/out").first()
    assert (back["name"], back["admin2_code"]) == ("  Foo ", " 02")


def test_lines_of_a_split_file_keep_their_order(spark, scratch):
    rows = [{c: str(i) for c in PLACE_COLUMNS} for i in range(3000)]
    write_places_csv(spark.createDataFrame(rows).coalesce(1), f"{scratch}/out")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        back = read_places_csv(spark, f"{scratch}/out").orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len({r["line_no"] for r in back}) == 3000
    assert [int(r["geonameid"]) for r in back] == list(range(3000))


def test_only_whole_values_parse(spark):
    cases = {"1234.0": 1234, "1.5e5": 150000, "1500e-2": 15, "0.00": 0, "1e-20": None,
             "1234.0000000000000000001": None, "12\n": None, "12.5": None, "-": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r.t: r.v for r in df.select("t", parse_whole_decimal("t").alias("v")).collect()} == cases
