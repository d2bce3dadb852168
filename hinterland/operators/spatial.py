"""Distance joins between point tables without a cross join.

`pairs_within` finds every pair of points at most `max_km` apart. Each point
is placed on the sphere in 3-D Cartesian kilometres and bucketed into cubes
whose side is `max_km`. A chord is never longer than its arc, so two points
within `max_km` along the surface lie in the same or in neighbouring cubes:
the right side is exploded to those of its 27 neighbour cubes that begin
within `max_km`, the join is an equi-join on the cube, and the exact haversine
distance filters the result.
Each left point has one cube, so no pair repeats. Poles and the date line
need no special case, since cubes know nothing of latitude and longitude.

The equi-join lets Spark choose the physical join: a broadcast hash join
when the exploded right side is small by Spark's own size estimate, else a
shuffle join on the cube key, where adaptive execution splits hot cubes.

`nearest` finds, for every left point, the closest right point however far
away. It searches cubes of several sizes from the largest down and leaves out
those that begin beyond the farthest possible nearest point, so that a point
is only compared with the few that its own cube can't rule out.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hinterland.functions.geo import MAX_DISTANCE_KM, haversine_from_parts, unit_vector, usable_point
from hinterland.params import EARTH_RADIUS_KM
from hinterland.sources.shared_state import state_root

# Side of the largest cubes of the nearest search, longer than the earth's radius. As a
# power of two, it makes every division into cubes exact.
COARSEST_KM = 8192.0

# The 27 offsets of a cube and its neighbours.
_NEIGHBOURS = list(itertools.product((-1, 0, 1), repeat=3))


def _with_cells(df: DataFrame, lat: str, lon: str, side_km: float) -> DataFrame:
    """Usable rows with their Cartesian position (_x, _y, _z) and cube (_cx, _cy, _cz)."""
    x, y, z = unit_vector(lat, lon)
    side = F.lit(float(side_km))
    return (
        df.filter(usable_point(lat, lon))
        .withColumns({"_x": x, "_y": y, "_z": z, "_p": F.radians(lat), "_l": F.radians(lon)})
        .withColumn("_cos", F.cos(F.col("_p")))
        .withColumns({f"_c{a}": F.floor(F.col(f"_{a}") / side).cast("long") for a in "xyz"})
    )


def _neighbour_cells(df: DataFrame, lat: str, lon: str, side_km: float, max_km: float) -> DataFrame:
    """Usable rows as in `_with_cells`, once for every cube that begins within max_km of them."""
    offsets = F.array(
        *[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
          for dx, dy, dz in _NEIGHBOURS]
    )
    cells = _with_cells(df, lat, lon, side_km)
    side, gap_sq = F.lit(float(side_km)), F.lit(0.0)
    for a in "xyz":
        above = F.col(f"_{a}") - F.col(f"_c{a}") * side
        gap = F.when(F.col(f"_o.d{a}") < 0, above).when(F.col(f"_o.d{a}") > 0, side - above).otherwise(F.lit(0.0))
        gap_sq = gap_sq + gap * gap
    return (
        cells.withColumn("_o", F.explode(offsets))
        .filter(gap_sq <= _chord_bound_sq(max_km))
        .withColumns(
            {
                "_cx": F.col("_cx") + F.col("_o.dx"),
                "_cy": F.col("_cy") + F.col("_o.dy"),
                "_cz": F.col("_cz") + F.col("_o.dz"),
            }
        )
        .drop("_o")
    )


def _chord_bound_sq(max_km: float) -> float:
    """Square of the longest straight-line chord between points max_km apart, with a
    small margin for rounding; the chord test may only let extra pairs through."""
    half_angle = min(max_km / (2 * EARTH_RADIUS_KM), math.pi / 2)
    chord = 2 * EARTH_RADIUS_KM * math.sin(half_angle)
    return chord * chord * (1 + 1e-9) + 1e-9


def pairs_within(
    left: DataFrame,
    right: DataFrame,
    max_km: float,
    left_prefix: str = "l_",
    right_prefix: str = "r_",
    distance_col: str = "distance_km",
    keys: tuple[str, ...] = (),
    limit=None,
    side_km: float | None = None,
) -> DataFrame:
    """All (left, right) pairs with haversine distance <= max_km.

    Both inputs need `latitude` and `longitude` columns; every column of each
    side is returned with its prefix, plus `distance_col`. Rows with a NULL,
    NaN or infinite coordinate form no pair. `keys` names extra columns that
    must be equal on both sides (for example a scenario id); they are
    returned once, unprefixed. `limit`, a column of the joined row (for
    example a per-scenario reach), lowers the bound per pair; it must not
    exceed max_km. `side_km` makes the cubes larger than max_km: a right point
    then goes to fewer cubes and is compared with more left points, which pays
    where `keys` leave few points in a cube.

    Candidates from neighbouring cubes first pass a chord test (plain
    arithmetic on the Cartesian positions); the exact haversine distance,
    which needs several trigonometric calls, is only evaluated for pairs that
    pass it.
    """
    if not max_km > 0:
        raise ValueError(f"max_km must be positive, got {max_km}")
    # A cube side of at least max_km keeps every pair within neighbouring
    # cubes; past the sphere's diameter one cube holds everything.
    side = min(max(float(max_km), side_km or 0.0), 2.0 * MAX_DISTANCE_KM) * (1 + 1e-9)
    lcols = [c for c in left.columns if c not in keys]
    rcols = [c for c in right.columns if c not in keys]
    l_ren = left.select(*keys, *[F.col(c).alias(left_prefix + c) for c in lcols])
    r_ren = right.select(*keys, *[F.col(c).alias(right_prefix + c) for c in rcols])
    llat, llon = left_prefix + "latitude", left_prefix + "longitude"
    rlat, rlon = right_prefix + "latitude", right_prefix + "longitude"
    parts = ("x", "y", "z", "p", "l", "cos")
    lc = _with_cells(l_ren, llat, llon, side).withColumnsRenamed({f"_{a}": f"_l{a}" for a in parts})
    rc = _neighbour_cells(r_ren, rlat, rlon, side, max_km).withColumnsRenamed({f"_{a}": f"_r{a}" for a in parts})
    joined = lc.join(rc, [*keys, "_cx", "_cy", "_cz"], "inner")
    chord_sq = sum(((F.col(f"_l{a}") - F.col(f"_r{a}")) * (F.col(f"_l{a}") - F.col(f"_r{a}")) for a in "xyz"),
                   F.lit(0.0))
    dist = haversine_from_parts("_lp", "_ll", "_lcos", "_rp", "_rl", "_rcos")
    bound = F.lit(float(max_km)) if limit is None else limit
    # CASE fixes the order: the haversine runs only for pairs the chord admits.
    near = F.when(chord_sq <= F.lit(_chord_bound_sq(max_km)), dist <= bound).otherwise(F.lit(False))
    return (
        joined.filter(near)
        .withColumn(distance_col, dist)
        .select(
            *keys,
            *[left_prefix + c for c in lcols],
            *[right_prefix + c for c in rcols],
            distance_col,
        )
    )


def materialize(df: DataFrame) -> tuple[DataFrame, int]:
    """Compute `df` once, save it to the checkpoint folder and return it with its row count.

    The saved copy cuts the lineage, so later plans built on it stay short;
    persisting first keeps the checkpoint from computing `df` a second time.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = df.count()
    state_root(df.sparkSession)  # makes sure that there is a checkpoint folder
    saved = df.checkpoint()
    df.unpersist()
    return saved, n


def _cubes(points: DataFrame, keys: Sequence[str], side: str, level: int) -> DataFrame:
    """The distinct cubes of a level that hold points, each with the cube around it one level up."""
    own = [F.shiftright(f"_c{a}", 2 * level).alias(f"_{side}{a}") for a in "xyz"]
    around = [F.shiftright(f"_c{a}", 2 * level + 2).alias(f"_{side}{a}_up") for a in "xyz"]
    return points.select(*keys, *own, *around).distinct()


def nearest_cubes(points: DataFrame, targets: DataFrame, keys: Sequence[str] = (), levels: int = 4) -> DataFrame:
    """Per cube of points, the cubes that can hold the nearest target of any point in it.

    Both inputs need the finest level's cube as _cx, _cy, _cz. From level to level,
    both sides' cubes are divided by four along each axis. The farthest that a
    target of one cube can be bounds the search: cubes that begin beyond it are left
    out, with all that they hold. Returns `keys`, _qx to _qz and _tx to _tz.
    """
    # The coarsest cubes meet at the centre of the earth, so eight of them hold everything.
    whole = F.array(*[F.struct(*[F.lit(v).cast("long").alias(f"_t{a}") for a, v in zip("xyz", corner)])
                      for corner in itertools.product((-1, 0), repeat=3)])
    top = _cubes(points, keys, "q", levels).select(*keys, "_qx", "_qy", "_qz", F.explode(whole).alias("t"))
    pairs = top.select(*keys, "_qx", "_qy", "_qz", "t.*")
    apart = [F.abs(F.col(f"_q{a}") - F.col(f"_t{a}")) for a in "xyz"]
    closest = sum((F.greatest(d - 1, F.lit(0)) * F.greatest(d - 1, F.lit(0)) for d in apart), F.lit(0))
    farthest = sum(((d + 1) * (d + 1) for d in apart), F.lit(0))
    one_cube = Window.partitionBy(*keys, "_qx", "_qy", "_qz")
    for level in reversed(range(levels)):
        pairs = pairs.withColumnsRenamed({f"_{s}{a}": f"_{s}{a}_up" for s in "qt" for a in "xyz"})
        for side, held in (("q", points), ("t", targets)):
            pairs = pairs.join(_cubes(held, keys, side, level), [*keys, *[f"_{side}{a}_up" for a in "xyz"]])
        pairs = (
            pairs.withColumn("_reach", F.min(farthest).over(one_cube))
            .where(closest <= F.col("_reach"))
            .select(*keys, *[f"_{s}{a}" for s in "qt" for a in "xyz"])
        )
    return pairs


def nearest_by_position(
    left: DataFrame, right: DataFrame, right_id: str = "geonameid", keys: Sequence[str] = (), levels: int = 4
) -> DataFrame:
    """The nearest right point of every position on the left, however far.

    Returns `keys`, latitude, longitude, r_<right_id> and distance_km, one row for
    each distinct usable position that has a usable right point; ties go to the
    lowest right id. `keys` names columns that must be equal on both sides; a NULL
    equals nothing. The finest cubes measure 8,192 km / 4^levels: choose `levels`
    so that such a cube holds few right points.
    """
    where = [*keys, "latitude", "longitude"]
    side = COARSEST_KM / 4**levels
    spots, _ = materialize(_with_cells(left.select(*where).distinct(), "latitude", "longitude", side))
    once = right.filter(usable_point("latitude", "longitude")).groupBy(*where).agg(F.min(right_id).alias("_id"))
    targets, _ = materialize(_with_cells(once, "latitude", "longitude", side))
    cubes, _ = materialize(nearest_cubes(spots, targets, keys, levels))
    # Positions are as many as the points: they are never brought to the driver for a join.
    near = (
        spots.withColumnsRenamed({f"_c{a}": f"_q{a}" for a in "xyz"})
        .hint("merge")
        .join(cubes, [*keys, "_qx", "_qy", "_qz"])
    )
    there = targets.select(
        *keys, *[F.col(f"_c{a}").alias(f"_t{a}") for a in "xyz"], "_id",
        F.col("_p").alias("_rp"), F.col("_l").alias("_rl"), F.col("_cos").alias("_rcos"),
    )
    pairs = near.join(there, [*keys, "_tx", "_ty", "_tz"]).select(
        *where, "_id", haversine_from_parts("_p", "_l", "_cos", "_rp", "_rl", "_rcos").alias("_km")
    )
    best = F.min(F.struct("_km", "_id")).alias("_best")
    return pairs.groupBy(*where).agg(best).select(
        *where, F.col("_best._id").alias("r_" + right_id), F.col("_best._km").alias("distance_km")
    )


def nearest(left: DataFrame, right: DataFrame, left_id: str = "geonameid", right_id: str = "geonameid") -> DataFrame:
    """Nearest right point of every left point, however far.

    Returns (l_<left_id>, r_<right_id>, distance_km) for each left row with
    usable coordinates that has a usable right point; ties go to the lowest
    right id. Rows that share their coordinates, such as records without a true
    position at (0, 0), are searched for once and share the answer.
    """
    points, _ = materialize(
        left.select(left_id, "latitude", "longitude").filter(usable_point("latitude", "longitude"))
    )
    answers = nearest_by_position(points, right, right_id)
    return points.join(answers.hint("merge"), ["latitude", "longitude"]).select(
        F.col(left_id).alias("l_" + left_id), "r_" + right_id, "distance_km"
    )
