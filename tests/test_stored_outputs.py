import glob
import os

from hinterland import jobs
from hinterland.sources.shared_state import durable_root


def test_every_change_line_is_returned_or_set_aside(spark, data_root):
    tables = os.path.join(data_root, "odd")
    lines = spark.read.parquet(os.path.join(tables, "gazetteer_changes.parquet")).count()
    root = durable_root(spark).removeprefix("file:")
    pattern = os.path.join(root, "hinterland", "change-lines", "*", "*", "quarantine")
    before = set(glob.glob(pattern))
    parsed = jobs.parse_change_lines(spark, tables).count()
    (written,) = set(glob.glob(pattern)) - before
    assert parsed + spark.read.parquet(written).count() == lines


def test_a_second_merge_leaves_the_first_readable(spark, data_root):
    tables = os.path.join(data_root, "odd")
    first = jobs.apply_daily_changes(spark, tables)
    second = jobs.apply_daily_changes(spark, tables)
    assert first.count() == second.count() > 0
    assert not set(first.inputFiles()) & set(second.inputFiles())
