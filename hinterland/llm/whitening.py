"""Whitening of embeddings: uncorrelated components of unit variance.

Every task keeps the eigendecomposition of the rows that it has read, block by
block, through centred rank-one updates (see `spectrum`). The tasks' spectra are
merged in groups, again by rank-one updates, until one is left. A last pass over
all rows projects them on its eigenvectors, and the small covariance of the
projections corrects the eigenpairs (Rayleigh-Ritz), so the result does not depend
on how rows were dealt to tasks.

Entries are turned into whole numbers first, so sums over all rows are exact.
Nothing but spectra and sums leaves a task: its size is the square of the vectors' length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.llm.shared import saved
from hinterland.llm.spectrum import Spectrum

SCALE = 64
SHIFT = 1_000_000
COMPONENTS = 32
ROWS_AT_ONCE = 4096
#: Partial results that one task merges.
FAN_IN = 16
#: Eigenvalues below this share of the largest are rounding errors.
LEAST_SHARE = 1e-12
#: Larger entries have no exact whole number.
LARGEST = float(1 << 45)

PARTIAL = "part long, count long, totals array<long>, values array<double>, matrix array<double>"
WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)

Batches = Iterator[pd.DataFrame]


@dataclass(frozen=True)
class Whitening:
    """Exact count and sums of the fit list, its leading eigenpairs and the total variance."""

    count: int
    totals: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        # Whole numbers are parted before the division, so no digit is lost.
        whole, rest = self.totals // self.count, self.totals % self.count
        return (rows - whole) - rest / self.count

    def project(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.vectors / np.sqrt(self.values)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened components of every vector, one row for each, the largest variance first.

    Each entry c counts as floor(64 * c) + 1,000,000. Returns vec_id, component
    (from 1, at most 32), n (number of vectors), deviation (squared distance from
    the mean times n squared, exact; NULL beyond 64 bits), whitened, explained
    (the component's share of the variance) and identity_error (the largest
    difference between the covariance of `whitened` and the identity).

    Vectors that are NULL or hold NULL, NaN, infinite or huge entries take no part,
    nor do vectors of another length than the most common one. Repeated rows count
    and return each; NULL ids are returned. Components without variance, as with a
    single vector or equal ones, have no rows, and an empty table gives none.
    Other columns are not read.
    """
    entries = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")).where(
        "vector IS NOT NULL AND size(vector) > 0 AND "
        f"NOT exists(vector, c -> c IS NULL OR isnan(c) OR abs(c) > {LARGEST}D)"
    )
    common = entries.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    entries = entries.where(F.size("vector") == common["length"])
    model = _refined(entries, _fit(entries, common["length"]))
    error = _identity_error(entries, model)
    return entries.mapInPandas(lambda batches: _projected(batches, model, error), WHITENED)


def whole_numbers(column: pd.Series) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    entries = np.stack(column.to_numpy()).astype(np.float64)
    return np.floor(SCALE * entries).astype(np.int64) + SHIFT


def _blocks(batches: Batches) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.iloc[start : start + ROWS_AT_ONCE]
            yield part, whole_numbers(part["vector"])


def _partial(count: int, totals: np.ndarray, values: np.ndarray, matrix: np.ndarray, part: int) -> pd.DataFrame:
    row = {"part": part, "count": count, "totals": totals, "values": values, "matrix": matrix.ravel()}
    return pd.DataFrame({name: [value] for name, value in row.items()})


def _merged(partials: DataFrame, merge: Callable[[pd.DataFrame], pd.DataFrame]):
    """All partial results merged into one row, FAN_IN at a time."""
    # A task that had no rows leaves a gap in the numbers, which only makes a group smaller.
    partials = saved(partials)
    highest = partials.agg(F.max("part")).first()[0]
    while highest > 0:
        group = F.floor(F.col("part") / FAN_IN).alias("group")
        partials = saved(partials.groupBy(group).applyInPandas(merge, PARTIAL))
        highest //= FAN_IN
    return partials.first()


def _fit(entries: DataFrame, size: int) -> Whitening:
    """Exact sums, and the spectrum of all rows from rank-one updates."""

    def fit(batches: Batches) -> Batches:
        spectrum, totals = Spectrum.empty(size), np.zeros(size, np.int64)
        for _, rows in _blocks(batches):
            totals += rows.sum(axis=0)
            spectrum = spectrum.with_rows(rows - float(SHIFT))
        if spectrum.count:
            part = TaskContext.get().partitionId()
            yield _partial(spectrum.count, totals, spectrum.values, spectrum.vectors, part)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        merged, totals = Spectrum.empty(size), np.zeros(size, np.int64)
        for row in rows.sort_values("part").itertuples():
            own = np.asarray(row.totals)
            mean = own / row.count - SHIFT
            vectors = np.asarray(row.matrix).reshape(size, size)
            merged = merged.merged(Spectrum(row.count, mean, np.maximum(row.values, 0), vectors))
            totals += own
        return _partial(merged.count, totals, merged.values, merged.vectors, rows["part"].min() // FAN_IN)

    row = _merged(entries.mapInPandas(fit, PARTIAL), merge)
    values = np.asarray(row["values"]) / row["count"]
    vectors = np.asarray(row["matrix"]).reshape(size, size)
    return Whitening(row["count"], np.asarray(row["totals"], np.int64), values, vectors, values.sum())


def _refined(entries: DataFrame, rough: Whitening) -> Whitening:
    """Rayleigh-Ritz: the eigenpairs of the exact covariance within the rough eigenvectors' basis."""
    moments = _covariance(entries, lambda rows: rough.centred(rows) @ rough.vectors, len(rough.values))
    values, turned = np.linalg.eigh(moments)
    kept = np.argsort(-values, kind="stable")[:COMPONENTS]
    kept = kept[values[kept] > LEAST_SHARE * max(values[-1], 0)]
    return Whitening(rough.count, rough.totals, values[kept], rough.vectors @ turned[:, kept], np.trace(moments))


def _identity_error(entries: DataFrame, model: Whitening) -> float:
    if not len(model.values):
        return 0.0
    return float(np.abs(_covariance(entries, model.project, len(model.values)) - np.eye(len(model.values))).max())


def _covariance(entries: DataFrame, project: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The covariance of all projected rows, whose mean is 0 but for rounding."""

    def gather(batches: Batches) -> Batches:
        count, total, products = 0, np.zeros(size), np.zeros((size, size))
        for _, rows in _blocks(batches):
            found = project(rows)
            count, total, products = count + len(found), total + found.sum(axis=0), products + found.T @ found
        if count:
            yield _partial(count, np.zeros(0, np.int64), total, products, TaskContext.get().partitionId())

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        total, products = np.sum(list(rows["values"]), axis=0), np.sum(list(rows["matrix"]), axis=0)
        return _partial(rows["count"].sum(), np.zeros(0, np.int64), total, products, rows["part"].min() // FAN_IN)

    row = _merged(entries.mapInPandas(gather, PARTIAL), merge)
    mean = np.asarray(row["values"]) / row["count"]
    return np.asarray(row["matrix"]).reshape(size, size) / row["count"] - np.outer(mean, mean)


def _projected(batches: Batches, model: Whitening, error: float) -> Batches:
    shown = len(model.values)
    explained = model.values / model.trace if shown else model.values
    for part, rows in _blocks(batches):
        deviation = _deviations(rows, model)
        yield pd.DataFrame(
            {
                "vec_id": part["vec_id"].repeat(shown).to_numpy(),
                "component": np.tile(np.arange(1, shown + 1, dtype=np.int32), len(rows)),
                "n": model.count,
                "deviation": pd.array(deviation, "Int64").repeat(shown),
                "whitened": model.project(rows).ravel(),
                "explained": np.tile(explained, len(rows)),
                "identity_error": error,
            }
        )


def _deviations(rows: np.ndarray, model: Whitening) -> list[int | None]:
    """Per row, the sum of (n * x - S)^2 in exact arithmetic; None beyond 64 bits."""
    rough = (model.centred(rows) * model.count) ** 2
    if rough.sum(axis=1).max(initial=0) < 2.0**62 and float(np.abs(rows).max(initial=0)) * model.count < 2.0**62:
        return (((model.count * rows - model.totals) ** 2).sum(axis=1)).tolist()
    exact = ((model.count * rows.astype(object) - model.totals.astype(object)) ** 2).sum(axis=1)
    return [int(d) if d < 1 << 63 else None for d in exact]
