"""The export job: write cleaned places as the CSV hand-off and count them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hinterland.operators.cleaning import DISTRICT, WHOLE_DISTRICT, CharterList, clean_places, exportable
from hinterland.schema import COUNTRY_PLACE_COLUMNS, PLACE_COLUMNS
from hinterland.sources.place_export import write_places_csv
from hinterland.sources.tables import read_gazetteer_tsv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportCounts:
    clean_rows: int
    written_rows: int


def export_places(rows: DataFrame, out_dir: str, columns: Sequence[str] = PLACE_COLUMNS) -> int:
    """Write `rows` as the hand-off folder (replacing old output); return the rows written."""
    obs = Observation("written")
    write_places_csv(rows.observe(obs, F.count(F.lit(1)).alias("n")), out_dir, columns)
    return int(obs.get["n"])


def export_clean_places(
    gazetteer: DataFrame,
    charter: CharterList,
    out_dir: str,
    district: Sequence[str] = DISTRICT,
    columns: Sequence[str] = PLACE_COLUMNS,
) -> ExportCounts:
    """Clean the dump, drop places lacking population or coordinates, write the
    hand-off and report both counts. One pass: the counts are observed during
    the write, nothing is collected.
    """
    seen = Observation("clean")
    clean = clean_places(gazetteer, charter, district, columns).observe(seen, F.count(F.lit(1)).alias("n"))
    written = export_places(exportable(clean), out_dir, columns)
    return ExportCounts(int(seen.get["n"]), written)


def dump_to_handoff(spark: SparkSession, dump_path: str, charter: CharterList, out_dir: str) -> ExportCounts:
    """From a raw text dump of any number of countries to the hand-off of its clean places.

    District codes are only unique within a country and province, so a charter
    city removes records of its own district alone. The hand-off in `out_dir` is
    replaced; it names each place's country.
    """
    dump = read_gazetteer_tsv(spark, dump_path)
    counts = export_clean_places(dump, charter, out_dir, WHOLE_DISTRICT, COUNTRY_PLACE_COLUMNS)
    log.info("%d clean places, %d written to %s", counts.clean_rows, counts.written_rows, out_dir)
    return counts
