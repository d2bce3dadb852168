"""Reports built on a catchment run agree with the run's own figures."""

import os

from pyspark.sql import functions as F

from hinterland import jobs


def _folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_growth_curve_ends_at_each_metros_gain(spark, data_root):
    d = _folder(data_root)
    curve = jobs.metro_growth_curve(spark, d)
    last = curve.groupBy("metro_id").agg(
        F.max_by("cumulative_pop", "round").alias("pop"), F.max_by("cumulative_towns", "round").alias("towns")
    )
    metros = jobs.catchment_metros(spark, d).select(
        F.col("geonameid").alias("metro_id"), "added_pop", "added_towns"
    )
    joined = metros.join(last, "metro_id", "left").collect()
    for r in joined:
        assert (r["pop"] or 0) == r["added_pop"] and (r["towns"] or 0) == r["added_towns"]
    # Running totals never fall and shares stay within [0, 1].
    bad = curve.filter(
        (F.col("cumulative_pop") < F.col("captured_pop"))
        | (F.col("share_of_final_gain") < 0)
        | (F.col("share_of_final_gain") > 1 + 1e-12)
    ).count()
    assert bad == 0


def test_district_shares_add_up(spark, data_root):
    d = _folder(data_root)
    shares = jobs.district_catchment_shares(spark, d)
    sums = shares.groupBy("admin2_code").agg(F.sum("share").alias("s"), F.sum("towns").alias("n"))
    by_district = {r["admin2_code"]: r for r in sums.collect()}
    towns = jobs.catchment_towns(spark, d).filter(F.col("admin2_code").isNotNull())
    counts = {r["admin2_code"]: r["n"] for r in towns.groupBy("admin2_code").agg(F.count("*").alias("n")).collect()}
    assert set(by_district) == set(counts)
    for code, r in by_district.items():
        assert r["n"] == counts[code]
        assert r["s"] is None or abs(r["s"] - 1.0) < 1e-9


def test_towns_by_scenario_match_each_scenarios_counts(spark, data_root):
    d = _folder(data_root)
    towns = jobs.catchment_towns_by_scenario(spark, d)
    got = {
        r["scenario_id"]: (r["captured"], r["orphans"])
        for r in towns.groupBy("scenario_id")
        .agg(F.count("metro_id").alias("captured"), F.count_if(F.col("metro_id").isNull()).alias("orphans"))
        .collect()
    }
    want = {r["scenario_id"]: (r["captured"], r["orphans"]) for r in jobs.scenario_sweep(spark, d).collect()}
    assert got == want
