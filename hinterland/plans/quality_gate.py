"""The quality gate of the cleaned places.

Five checks: no impostors around the ten largest charter cities, and the
four expectations. The report is written first; the job then fails when any
check failed, so a scheduler stops the downstream work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.operators.cleaning import CharterList
from hinterland.operators.quality import impostor_audit, standard_report


class QualityGateFailed(RuntimeError):
    """Raised after the report is written when a check did not pass."""


def gate_report(clean: DataFrame, charter: CharterList) -> DataFrame:
    """check_name, failures, success for the impostor audit and the four expectations."""
    imp = impostor_audit(clean, charter).agg(
        F.lit("impostors").alias("check_name"),
        F.coalesce(F.sum("impostors"), F.lit(0)).cast("bigint").alias("failures"),
    ).withColumn("success", F.col("failures") == 0)
    exp = standard_report(clean, charter).select(
        "check_name", F.col("unexpected").alias("failures"), "success"
    )
    return imp.unionByName(exp)


def write_gate_report(report: DataFrame, out_dir: str) -> None:
    report.coalesce(1).write.mode("overwrite").parquet(out_dir)


def run_quality_gate(spark, clean: DataFrame, charter: CharterList, out_dir: str) -> DataFrame:
    """Write the report to out_dir, then raise QualityGateFailed if any check failed."""
    write_gate_report(gate_report(clean, charter), out_dir)
    report = spark.read.parquet(out_dir)
    failed = [r["check_name"] for r in report.filter(~F.col("success")).select("check_name").collect()]
    if failed:
        raise QualityGateFailed(f"quality checks failed: {', '.join(sorted(failed))}")
    return report
