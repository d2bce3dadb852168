"""Approximate profiles stay within their stated error of the exact values."""

import bisect
import collections
import os

from pyspark.sql import functions as F

from hinterland.operators.cleaning import inhabited
from hinterland.operators.profiles import distinct_names_approx, population_quantiles_approx
from hinterland.sources.tables import read_gazetteer


def _inhabited_rows(spark, data_root):
    g = read_gazetteer(spark, os.path.join(data_root, "sf0.01"))
    rows = inhabited(g).filter(F.col("country_code").isNotNull()).select("country_code", "name", "population")
    return g, rows.collect()


def test_distinct_names_close_to_exact(spark, data_root):
    g, rows = _inhabited_rows(spark, data_root)
    exact = collections.defaultdict(set)
    for r in rows:
        if r.name is not None:
            exact[r.country_code].add(r.name)
    got = {r.country_code: r.distinct_names for r in distinct_names_approx(g).collect()}
    assert set(got) == {r.country_code for r in rows}
    for code, names in exact.items():
        # 1% relative standard deviation: 5 sigma is a generous bound.
        assert abs(got[code] - len(names)) <= max(1, 0.05 * len(names)), code


def test_population_quantiles_rank_error(spark, data_root):
    g, rows = _inhabited_rows(spark, data_root)
    per = collections.defaultdict(list)
    for r in rows:
        per[r.country_code].append(r.population)
    got = {r.country_code: r for r in population_quantiles_approx(g).collect()}
    assert set(got) == set(per)
    for code, pops in per.items():
        pops.sort()
        n = len(pops)
        assert got[code].row_count == n
        for p, value in ((0.5, got[code].p50), (0.9, got[code].p90), (0.99, got[code].p99)):
            # The returned value is a population present in the data whose rank
            # is within 1/accuracy of the target rank (accuracy 10,000).
            lo, hi = bisect.bisect_left(pops, value), bisect.bisect_right(pops, value)
            assert hi > lo, (code, p)
            target = p * n
            assert lo - 1 - n / 10_000 <= target <= hi + n / 10_000, (code, p, value)
