"""The iterative catchment assignment, run as a sequence of Spark jobs.

In round r every metro reaches out to a radius set by its population at the
start of the round; each town not yet captured and within reach of a metro
joins the metro with the strongest pull exp(-1.4 d / R), ties to the lowest
metro id. Captures are final, and captured people widen the metro's reach
from the next round. A run ends after a round that captured nothing, or
after its last allowed round.

Several parameter sets (scenarios) run together: every table carries a
`scenario_id`, each round advances every scenario still running, and one
scenario's end does not stop the others.

Places may belong to regions, such as countries. A metro then captures only towns
of its own region, and an id may occur in several. A region whose metros capture
nothing in a round captures nothing later either, so all regions share the rounds.

Scale notes:

* Distances are computed once. No radius exceeds a scenario's max_r, so the
  pairs within max_r hold everything a round can use. They come from the
  cube-cell equi-join of `hinterland.operators.spatial`, are hash-partitioned
  by scenario, region and town and persisted; each round's join with the
  metros' radii and arg-max per town then run without moving the pairs again.
* Captured towns need no list of their own: a town was captured earlier
  exactly if an earlier radius of some metro reached it. So a round sends only
  a row per metro to the executors, never one per town.
* Each round writes its captures and the metros' history into the run
  folder, so the plan of a round never grows with the rounds before it and a
  stopped run resumes after its last completed round with the same result.
* The driver learns only per-scenario capture counts each round, through
  an observation on the captures write.
"""

from __future__ import annotations

import math
import os
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hinterland.functions.geo import impact, influence_radius_km
from hinterland.operators.catchment import strongest_metro
from hinterland.operators.spatial import pairs_within
from hinterland.params import CatchmentParams, validate
from hinterland.schema import ASSIGNABLE_COLUMNS
from hinterland.sources.shared_state import committed

# Scenario tables are parameter lists; more rows than this are refused
# rather than brought to the driver.
MAX_SCENARIOS = 1000

# Up to so many metros, over all scenarios, are copied to every executor in joins.
# With more, Spark chooses how to join.
MAX_COPIED_METROS = 1_000_000

KEY = ("scenario_id", "region")

SCENARIO_SCHEMA = T.StructType(
    [
        T.StructField("scenario_id", T.IntegerType()),
        T.StructField("threshold", T.LongType()),
        T.StructField("min_r", T.DoubleType()),
        T.StructField("max_r", T.DoubleType()),
        T.StructField("max_rounds", T.IntegerType()),
    ]
)

ROUND_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("scenario_id", T.IntegerType()),
        T.StructField("region", T.StringType()),
        T.StructField("metro_id", T.LongType()),
        T.StructField("town_id", T.LongType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("impact", T.DoubleType()),
        T.StructField("town_pop", T.LongType()),
        T.StructField("current_pop", T.LongType()),
        T.StructField("radius_km", T.DoubleType()),
        T.StructField("captured_towns", T.LongType()),
        T.StructField("captured_pop", T.LongType()),
        T.StructField("round", T.IntegerType()),
    ]
)

SITES_SCHEMA = T.StructType(
    [
        T.StructField("scenario_id", T.IntegerType()),
        T.StructField("region", T.StringType()),
        T.StructField("geonameid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("admin2_code", T.StringType()),
        T.StructField("role", T.StringType()),
    ]
)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("scenario_id", T.IntegerType()),
        T.StructField("rounds", T.IntegerType()),
        T.StructField("converged", T.BooleanType()),
    ]
)


@dataclass(frozen=True)
class Scenario:
    scenario_id: int
    threshold: int
    min_r: float
    max_r: float
    max_rounds: int


def scenarios_from_table(scenarios: DataFrame) -> list[Scenario]:
    """Collect a scenario table (size-checked) into validated parameter sets."""
    rows = (
        scenarios.select("scenario_id", "threshold", "min_r", "max_r", "max_rounds")
        .limit(MAX_SCENARIOS + 1)
        .collect()
    )
    if len(rows) > MAX_SCENARIOS:
        raise ValueError(f"more than {MAX_SCENARIOS} scenarios")
    out = [Scenario(int(r[0]), int(r[1]), float(r[2]), float(r[3]), int(r[4])) for r in rows]
    for s in out:
        validate(s.threshold, s.min_r, s.max_r, s.max_rounds)
    return sorted(out, key=lambda s: s.scenario_id)


def single_scenario(params: CatchmentParams, scenario_id: int = 1) -> list[Scenario]:
    return [Scenario(scenario_id, params.threshold, params.min_r, params.max_r, params.max_rounds)]


def _param_column(scenarios: list[Scenario], attr: str, type_name: str):
    """The value of parameter `attr` for the row's scenario_id, as a CASE expression.

    A CASE over literals is code-generated and cheap per row; the scenario
    list is small and size-checked.
    """
    sid = F.col("scenario_id")
    expr = None
    for s in scenarios:
        value = F.lit(getattr(s, attr)).cast(type_name)
        expr = F.when(sid == s.scenario_id, value) if expr is None else expr.when(sid == s.scenario_id, value)
    return expr


class CatchmentRun:
    """A catchment assignment over `places` for one or more scenarios.

    places: one row per place with geonameid, name, population, latitude,
    longitude and admin2_code, and unique within its `region`, if `places` has
    that column (NULL is a region like others). state_dir: a folder private to this run (same
    places and scenarios) in shared storage; a run started again on the same
    folder resumes after its last completed round.
    """

    def __init__(self, spark: SparkSession, places: DataFrame, scenarios: list[Scenario], state_dir: str):
        if not scenarios:
            raise ValueError("at least one scenario is needed")
        self.spark = spark
        self.places = places
        self.scenarios = scenarios
        self.state_dir = state_dir
        self._sites = None
        self._few_metros = None

    # -- paths -----------------------------------------------------------
    def _path(self, *parts: str) -> str:
        return os.path.join(self.state_dir, *parts)

    # -- inputs ----------------------------------------------------------
    def _scenario_sites(self) -> DataFrame:
        sc = self.scenarios
        per = F.explode(F.array(*[F.struct(F.lit(s.scenario_id).alias("scenario_id")) for s in sc]))
        threshold = _param_column(sc, "threshold", "bigint")
        role = (
            F.when(F.col("population") >= threshold, F.lit("metro"))
            .when(F.col("population") < threshold, F.lit("town"))
        )
        region = F.col("region") if "region" in self.places.columns else F.lit(None).cast("string")
        return (
            self.places.select(
                # Keys of joins are never NULL: the NULL region is the empty text.
                per.alias("_s"),
                F.coalesce(region, F.lit("")).alias("region"),
                *ASSIGNABLE_COLUMNS,
            )
            .select("_s.scenario_id", "*")
            .drop("_s")
            .withColumn("role", role)
            .filter(F.col("role").isNotNull())
        )

    def sites(self) -> DataFrame:
        """Places once per scenario, with their role ('metro' or 'town').

        Written once into the run folder when the run starts, so every round,
        every result and a resumed run read the same frozen input.
        """
        if self._sites is None:
            path = self._path("sites")
            if not committed(self.spark, path):
                self._scenario_sites().select(*SITES_SCHEMA.fieldNames()).write.mode("overwrite").parquet(path)
            self._sites = self.spark.read.schema(SITES_SCHEMA).parquet(path)
        return self._sites

    def _per_metro(self, df: DataFrame) -> DataFrame:
        """`df`, with a row per metro, marked to be copied to every executor in joins if metros are few.

        By the size of the files, which hold the towns too, Spark would often
        move all towns or pairs to the metros instead.
        """
        if self._few_metros is None:
            metros = self.sites().filter(F.col("role") == "metro")
            self._few_metros = metros.count() <= MAX_COPIED_METROS
        return F.broadcast(df) if self._few_metros else df

    def metro_sites(self) -> DataFrame:
        """The sites that are metros, ready to be joined to towns."""
        return self._per_metro(self.sites().filter(F.col("role") == "metro"))

    def _pairs(self) -> DataFrame:
        """Every (town, metro) pair a round can use, with the town's population.

        Hash-partitioned by (scenario_id, town_id) and kept in executor memory
        (spilling to disk) for the whole run: each round's arg-max per town
        then reuses this layout instead of shuffling the pairs again. The lineage is a single join and
        never grows with the rounds, so a lost executor just recomputes its
        partitions.

        One distance join serves every scenario: it takes each place that is a
        town, or a metro, under any of them, and a pair then goes to the
        scenarios whose threshold parts the two and whose reach spans them.
        """
        sc = self.scenarios
        # Every scenario holds the same places.
        places = self.sites().filter(F.col("scenario_id") == sc[0].scenario_id)
        point = ("region", "geonameid", "latitude", "longitude", "population")
        towns = places.filter(F.col("population") < max(s.threshold for s in sc)).select(*point)
        metros = places.filter(F.col("population") >= min(s.threshold for s in sc)).select(*point)
        limits = F.array(
            *[
                F.struct(
                    F.lit(s.scenario_id).alias("scenario_id"),
                    F.lit(s.threshold).cast("bigint").alias("threshold"),
                    F.lit(s.max_r).alias("max_r"),
                )
                for s in sc
            ]
        )
        pairs = (
            pairs_within(towns, metros, max(s.max_r for s in sc), keys=("region",))
            .select("*", F.inline(limits))
            .filter(
                (F.col("l_population") < F.col("threshold"))
                & (F.col("r_population") >= F.col("threshold"))
                & (F.col("distance_km") <= F.col("max_r"))
            )
            .select(
                *KEY,
                F.col("l_geonameid").alias("town_id"),
                F.col("r_geonameid").alias("metro_id"),
                "distance_km",
                F.col("l_population").alias("town_pop"),
            )
        )
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        by_town = pairs.repartition(n, *KEY, "town_id").sortWithinPartitions(*KEY, "town_id")
        return by_town.persist(StorageLevel.MEMORY_AND_DISK)

    def _radius(self, pop_col: str = "current_pop"):
        sc = self.scenarios
        return influence_radius_km(
            pop_col, _param_column(sc, "min_r", "double"), _param_column(sc, "max_r", "double")
        )

    # -- state -----------------------------------------------------------
    # Each round writes one folder, rounds/round=<r>, holding two kinds of
    # rows: 'c' for the round's captures and 'h' for every running metro's
    # state in the round. One write per round keeps the fixed cost of a round
    # low; the folder appears only when the write commits.
    def _rounds(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(ROUND_SCHEMA).parquet(self._path("rounds"))
        except AnalysisException:
            return None

    def _completed_rounds(self) -> dict[int, dict[int, int]]:
        """Captures per scenario of every completed round."""
        rounds = self._rounds()
        if rounds is None:
            return {}
        counts: dict[int, dict[int, int]] = {}
        for row in (
            rounds.groupBy("round", "scenario_id")
            .agg(F.count_if(F.col("kind") == "c").alias("n"))
            .collect()
        ):
            counts.setdefault(row["round"], {})[row["scenario_id"]] = row["n"]
        return {r: c for r, c in counts.items() if committed(self.spark, self._path(f"rounds/round={r}"))}

    def _replay(self, counts: dict[int, dict[int, int]]):
        """Per scenario: [active, rounds, converged] after the completed rounds."""
        state = {}
        for s in self.scenarios:
            active, rounds, converged = True, 0, False
            r = 1
            while active and r in counts:
                got = counts[r].get(s.scenario_id, 0)
                if got == 0:
                    active, converged = False, True
                else:
                    rounds = r
                    if r >= s.max_rounds:
                        active = False
                r += 1
            state[s.scenario_id] = [active, rounds, converged]
        return state

    def run(self) -> "CatchmentRun":
        """Run (or resume) until every scenario has ended; returns self."""
        if committed(self.spark, self._path("status")):
            return self
        counts = self._completed_rounds()
        state = self._replay(counts)
        r = 1
        while r in counts:
            r += 1
        by_id = {s.scenario_id: s for s in self.scenarios}
        pairs = None
        while any(v[0] for v in state.values()):
            active = [sid for sid, v in state.items() if v[0]]
            if pairs is None:
                pairs = self._pairs()
            got = self._round(r, active, pairs)
            for sid in active:
                if got.get(sid, 0) == 0:
                    state[sid] = [False, state[sid][1], True]
                else:
                    state[sid][1] = r
                    if r >= by_id[sid].max_rounds:
                        state[sid][0] = False
            r += 1
        if pairs is not None:
            pairs.unpersist()
        rows = F.array(
            *[
                F.struct(
                    F.lit(sid).cast("int").alias("scenario_id"),
                    F.lit(v[1]).cast("int").alias("rounds"),
                    F.lit(v[2]).alias("converged"),
                )
                for sid, v in sorted(state.items())
            ]
        )
        # Built from literals in the JVM: a few rows need no Python worker.
        status = self.spark.range(1).select(F.inline(rows))
        status.write.mode("overwrite").parquet(self._path("status"))
        return self

    def _metro_state(self, r: int, active: list[int]) -> DataFrame:
        """(scenario_id, metro_id, current_pop) at the start of round r."""
        if r == 1:
            base = self.sites().filter(F.col("role") == "metro").select(
                *KEY, F.col("geonameid").alias("metro_id"), F.col("population").alias("current_pop")
            )
        else:
            prev = self._rounds().filter((F.col("round") == r - 1) & (F.col("kind") == "h"))
            base = prev.select(
                *KEY, "metro_id", (F.col("current_pop") + F.col("captured_pop")).alias("current_pop")
            )
        return base.filter(F.col("scenario_id").isin(active))

    def _winners(self, r: int, active: list[int], state: DataFrame, pairs: DataFrame) -> DataFrame:
        """The metro that captures each town in round r; towns captured earlier give no row."""
        radii = state.select(*KEY, "metro_id", "radius_km", F.lit(None).cast("double").alias("reached_km"))
        if r > 1:
            reached = (
                self._rounds()
                .filter((F.col("round") < r) & (F.col("kind") == "h"))
                .groupBy(*KEY, "metro_id")
                .agg(F.max("radius_km").alias("reached_km"))
            )
            radii = radii.drop("reached_km").join(reached, [*KEY, "metro_id"], "left")
        # An earlier capture outweighs every pull, so its town has no winner in this round.
        captured = F.col("distance_km") <= F.col("reached_km")
        scored = (
            pairs.filter(F.col("scenario_id").isin(active))
            .join(self._per_metro(radii), [*KEY, "metro_id"], "inner")
            .filter(F.col("distance_km") <= F.greatest("radius_km", "reached_km"))
            .withColumn("impact", F.when(captured, F.lit(math.inf)).otherwise(impact("distance_km", "radius_km")))
        )
        return strongest_metro(scored, keys=KEY, carry=("town_pop",)).filter(F.col("impact") < math.inf)

    def _round(self, r: int, active: list[int], pairs: DataFrame) -> dict[int, int]:
        state = self._metro_state(r, active).withColumn("radius_km", self._radius())
        # Both the captures and the metros' gains read the winners.
        winners = self._winners(r, active, state, pairs).persist(StorageLevel.MEMORY_AND_DISK)
        gains = winners.groupBy(*KEY, "metro_id").agg(
            F.count(F.lit(1)).alias("captured_towns"), F.sum("town_pop").alias("captured_pop")
        )
        history = state.join(gains, [*KEY, "metro_id"], "left").select(
            F.lit("h").alias("kind"),
            *KEY,
            "metro_id",
            "current_pop",
            "radius_km",
            F.coalesce("captured_towns", F.lit(0)).cast("bigint").alias("captured_towns"),
            F.coalesce("captured_pop", F.lit(0)).cast("bigint").alias("captured_pop"),
        )
        obs = Observation(f"round_{r}_{uuid.uuid4().hex}")
        caps = winners.observe(
            obs, *[F.count_if(F.col("scenario_id") == sid).alias(f"s{sid}") for sid in active]
        ).withColumn("kind", F.lit("c"))
        out = caps.unionByName(history, allowMissingColumns=True).select(
            *[F.col(f.name).cast(f.dataType) for f in ROUND_SCHEMA.fields if f.name != "round"]
        )
        out.write.mode("overwrite").parquet(self._path("rounds", f"round={r}"))
        metrics = obs.get
        winners.unpersist()
        return {sid: int(metrics.get(f"s{sid}", 0) or 0) for sid in active}

    # -- results ---------------------------------------------------------
    def status(self) -> DataFrame:
        """Per scenario: metros, towns, captured, orphans, rounds, converged."""
        st = self.spark.read.parquet(self._path("status"))
        roles = (
            self.sites()
            .groupBy("scenario_id")
            .agg(
                F.count_if(F.col("role") == "metro").alias("metros"),
                F.count_if(F.col("role") == "town").alias("towns"),
            )
        )
        caps = self.captures().groupBy("scenario_id").agg(F.count(F.lit(1)).alias("captured"))
        return (
            st.join(roles, "scenario_id", "left")
            .join(caps, "scenario_id", "left")
            .select(
                "scenario_id",
                F.coalesce("metros", F.lit(0)).cast("bigint").alias("metros"),
                F.coalesce("towns", F.lit(0)).cast("bigint").alias("towns"),
                F.coalesce("captured", F.lit(0)).cast("bigint").alias("captured"),
                (F.coalesce("towns", F.lit(0)) - F.coalesce("captured", F.lit(0))).cast("bigint").alias("orphans"),
                F.col("rounds").cast("int").alias("rounds"),
                "converged",
            )
        )

    def captures(self) -> DataFrame:
        """Every capture: scenario_id, region, town_id, metro_id, distance_km, impact, town_pop, round."""
        rounds = self._rounds()
        if rounds is None:
            return self.spark.createDataFrame(
                [],
                "scenario_id int, region string, town_id bigint, metro_id bigint, distance_km double, "
                "impact double, town_pop bigint, round int",
            )
        return rounds.filter(F.col("kind") == "c").select(
            *KEY, "town_id", "metro_id", "distance_km", "impact", "town_pop", "round"
        )

    def history(self) -> DataFrame:
        """Per scenario, metro and round run: current_pop at the start, radius_km, captures."""
        rounds = self._rounds()
        if rounds is None:
            return self.spark.createDataFrame(
                [],
                "scenario_id int, region string, metro_id bigint, round int, current_pop bigint, radius_km double, "
                "captured_towns bigint, captured_pop bigint",
            )
        return rounds.filter(F.col("kind") == "h").select(
            *KEY,
            "metro_id",
            "round",
            "current_pop",
            "radius_km",
            "captured_towns",
            "captured_pop",
        )

    def towns(self) -> DataFrame:
        """Every town with its final metro (NULL columns for an orphan)."""
        towns = self.sites().filter(F.col("role") == "town")
        metro_names = self.metro_sites().select(
            *KEY, F.col("geonameid").alias("metro_id"), F.col("name").alias("metro_name")
        )
        caps = self.captures().select(
            *KEY,
            F.col("town_id").alias("geonameid"),
            "metro_id",
            "distance_km",
            "impact",
            F.col("round").alias("iteration_captured"),
        )
        # Captures are as many as towns. Their files are so compact that Spark would
        # take them for a small table and bring them all to the driver.
        caps = caps.hint("merge")
        return (
            towns.join(caps, [*KEY, "geonameid"], "left")
            .join(metro_names, [*KEY, "metro_id"], "left")
            .select(
                *KEY,
                "geonameid",
                "name",
                "population",
                "latitude",
                "longitude",
                "admin2_code",
                "metro_id",
                "metro_name",
                "distance_km",
                "impact",
                "iteration_captured",
            )
        )

    def metros(self) -> DataFrame:
        """Every metro's final state: population, gains, towns and the last radius used."""
        metros = self.sites().filter(F.col("role") == "metro")
        last = (
            self.history()
            .groupBy(*KEY, "metro_id")
            .agg(
                F.max_by(
                    F.struct(
                        (F.col("current_pop") + F.col("captured_pop")).alias("final_pop"),
                        F.col("radius_km").alias("radius_km"),
                    ),
                    F.col("round"),
                ).alias("_l"),
                F.sum("captured_towns").alias("added_towns"),
            )
        )
        return (
            metros.join(last.withColumnRenamed("metro_id", "geonameid"), [*KEY, "geonameid"], "left")
            .select(
                *KEY,
                "geonameid",
                "name",
                "population",
                "latitude",
                "longitude",
                F.coalesce(F.col("_l.final_pop"), F.col("population")).alias("current_pop"),
                (F.coalesce(F.col("_l.final_pop"), F.col("population")) - F.col("population")).alias("added_pop"),
                F.coalesce(F.col("added_towns"), F.lit(0)).cast("bigint").alias("added_towns"),
                F.coalesce(F.col("_l.radius_km"), self._radius("population")).alias("radius_km"),
            )
            .withColumn("growth_pct", F.lit(100.0) * F.col("added_pop") / F.col("population"))
        )
