"""Reduce a gazetteer dump to real inhabited places.

Two rules do the work:

* the inhabited filter keeps populated places (class P, an allowed feature
  code and a positive population);
* the charter-city shield: in every district that holds a place named like a
  charter city, only the most populous such place (the shield) survives, and
  every other record of the district - city sections, duplicates, villages -
  goes.

Everything is a lazy DataFrame transformation. Districts are never gathered
into one task: shields come from a partial (map-side) aggregation and reach
the rows through an equi-join, which adaptive execution broadcasts when the
shield table is small and splits when one district is hot.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hinterland.params import INHABITED_FEATURE_CLASS, INHABITED_FEATURE_CODES
from hinterland.schema import ASSIGNABLE_COLUMNS, PLACE_COLUMNS

#: Up to so many aliases are looked for one by one in the JVM, more of them all at once.
FEW_ALIASES = 8

#: Columns that name a district. Codes are unique within a country and province only,
#: so a dump of several countries needs all of WHOLE_DISTRICT.
DISTRICT = ("admin2_code",)
WHOLE_DISTRICT = ("country_code", "admin1_code", "admin2_code")


class CharterList:
    """Charter-city names and alias texts, the inputs of the shield rule.

    Names are matched exactly against `name` and `asciiname`; an alias marks a
    charter city when it occurs anywhere inside `alternatenames`. Names stay a
    table and reach the places by a join, so there may be any number of them.
    Aliases are brought to the tasks, where one search finds all of them.
    """

    def __init__(self, names: Sequence[str] | DataFrame, aliases: Sequence[str] = ()):
        self._names = names
        self.aliases = sorted(set(aliases))

    @classmethod
    def from_table(cls, charter: DataFrame) -> "CharterList":
        """Read a (name, match_kind) table."""
        aliases = charter.where("match_kind = 'alias' AND name != ''").select("name").distinct().collect()
        return cls(charter.where("match_kind = 'name'").select("name"), [r["name"] for r in aliases])

    def names(self, places: DataFrame) -> DataFrame:
        """The distinct names as column `listed`, in the session of `places`."""
        names = self._names
        if not isinstance(names, DataFrame):
            names = places.sparkSession.createDataFrame([(n,) for n in names], "name string")
        return names.select(F.col("name").alias("listed")).where("listed IS NOT NULL").distinct()

    def only_listed(self, places: DataFrame, column: str = "name") -> DataFrame:
        """The rows whose `column` is a listed name."""
        return places.join(self.names(places), F.col(column) == F.col("listed"), "left_semi")

    def flagged(self, places: DataFrame, column: str, flag: str) -> DataFrame:
        """`places` with a column `flag`: whether `column` is a listed name (false for NULL)."""
        names = self.names(places).withColumn("_found", F.lit(True))
        return places.join(names, F.col(column) == F.col("listed"), "left").select(
            *places.columns, F.coalesce("_found", F.lit(False)).alias(flag)
        )

    def aliases_in(self, column: str = "alternatenames") -> Column:
        """The distinct aliases that occur in a text column, as an array."""
        if len(self.aliases) > FEW_ALIASES:
            return _search(self.aliases)(column)
        every = F.array(*[F.lit(a) for a in self.aliases]).cast("array<string>")
        return F.filter(every, lambda alias: F.coalesce(F.contains(F.col(column), alias), F.lit(False)))


def _search(texts: list[str]):
    """A column function that finds all of `texts` in one pass over each value."""

    @F.pandas_udf("array<string>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for text in texts:
            automaton.add_word(text, text)
        automaton.make_automaton()
        for values in batches:
            yield pd.Series([sorted({t for _, t in automaton.iter(v)}) if v else [] for v in values], dtype=object)

    return found


def inhabited_predicate(codes: Sequence[str] = INHABITED_FEATURE_CODES):
    """Class P, a positive population and an allowed feature code; NULL when a field is NULL."""
    return (
        (F.col("feature_class") == INHABITED_FEATURE_CLASS)
        & (F.col("population") > 0)
        & F.col("feature_code").isin(list(codes))
    )


def inhabited(gazetteer: DataFrame, codes: Sequence[str] = INHABITED_FEATURE_CODES) -> DataFrame:
    """Rows of class P with a positive population and an allowed feature code.

    Comparisons are exact ('ppl' or ' PPL' are not PPL); a NULL in any of the
    three columns drops the row. Repeated rows stay repeated.
    """
    return gazetteer.filter(inhabited_predicate(codes))


def charter_matches(places: DataFrame, charter: CharterList) -> DataFrame:
    """`places` with matched_by, the rule that marks a row as a charter city, or NULL.

    matched_by is 'name' when the name is listed, else 'asciiname' when the
    ascii name is, else 'alias' when an alias text occurs in alternatenames.
    """
    flagged = charter.flagged(charter.flagged(places, "name", "_by_name"), "asciiname", "_by_ascii")
    matched = (
        F.when(F.col("_by_name"), F.lit("name"))
        .when(F.col("_by_ascii"), F.lit("asciiname"))
        .when(F.size(charter.aliases_in("alternatenames")) > 0, F.lit("alias"))
    )
    return flagged.withColumn("matched_by", matched).drop("_by_name", "_by_ascii")


def shield_candidates(places: DataFrame, charter: CharterList) -> DataFrame:
    """Inhabited rows marked as a charter city, with the rule that matched."""
    return charter_matches(places, charter).filter(F.col("matched_by").isNotNull())


def district_shields(candidates: DataFrame, district: Sequence[str] = DISTRICT) -> DataFrame:
    """The shield of each district: its most populous candidate, ties to the lowest id.

    One row per district with at least one candidate, all of its codes present:
    the codes, shield_id, shield_name, shield_population, candidates.
    A partial aggregation, so a district with many candidates is combined
    map-side before the shuffle.
    """
    best = F.min_by(
        F.struct(
            F.col("geonameid").alias("id"),
            F.col("name").alias("name"),
            F.col("population").alias("population"),
        ),
        F.struct(-F.col("population"), F.col("geonameid"), F.col("name")),
    )
    return (
        candidates.dropna(subset=list(district))
        .groupBy(*district)
        .agg(best.alias("s"), F.count(F.lit(1)).alias("candidates"))
        .select(
            *district,
            F.col("s.id").alias("shield_id"),
            F.col("s.name").alias("shield_name"),
            F.col("s.population").alias("shield_population"),
            "candidates",
        )
    )


def apply_shields(places: DataFrame, shields: DataFrame, district: Sequence[str] = DISTRICT) -> DataFrame:
    """Rows whose district has no shield, and rows that are their district's shield."""
    # Plain equality: rows that lack a code never meet a shield.
    kept = places.join(shields.select(*district, "shield_id"), list(district), "left").filter(
        F.col("shield_id").isNull() | (F.col("geonameid") == F.col("shield_id"))
    )
    return kept.select(*places.columns)


def removed_by_shield(places: DataFrame, shields: DataFrame) -> DataFrame:
    """Rows a shield removes, with the id of that shield."""
    return (
        places.join(shields.select("admin2_code", "shield_id"), "admin2_code", "inner")
        .filter(F.col("geonameid") != F.col("shield_id"))
        .select("geonameid", "name", "population", "feature_code", "admin2_code", "shield_id")
    )


def clean_places(
    gazetteer: DataFrame,
    charter: CharterList,
    district: Sequence[str] = DISTRICT,
    columns: Sequence[str] = PLACE_COLUMNS,
) -> DataFrame:
    """The cleaned places: inhabited rows after the shield rule, `columns` of them.

    Shields are chosen among inhabited rows only. Values are copied unchanged
    (NaN coordinates stay NaN) and repeated rows stay repeated. The output of
    one district never depends on the rows of another; `district` names the
    columns that tell districts apart.
    """
    base = inhabited(gazetteer)
    shields = district_shields(shield_candidates(base, charter), district)
    return apply_shields(base, shields, district).select(*columns)


def exportable(places: DataFrame) -> DataFrame:
    """Places with a population and both coordinates present and not NaN."""
    ok = F.col("population").isNotNull()
    for c in ("latitude", "longitude"):
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return places.filter(ok)


def one_row_per_place(places: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Reduce places to one row per geonameid (within `keys`), the input of a catchment run.

    The kept row has the largest population; ties go to the smallest
    feature_code, then name, latitude, longitude and admin2_code (NULL first).
    Partial aggregation keeps a heavily repeated id from landing in one task.
    """
    key = F.struct(
        -F.col("population").cast("decimal(20,0)"),
        F.col("feature_code"),
        F.col("name"),
        F.col("latitude"),
        F.col("longitude"),
        F.col("admin2_code"),
    )
    row = F.struct(*[F.col(c) for c in ASSIGNABLE_COLUMNS if c != "geonameid"])
    return (
        places.groupBy(*keys, "geonameid")
        .agg(F.min_by(row, key).alias("r"))
        .select(*keys, "geonameid", *[F.col(f"r.{c}").alias(c) for c in ASSIGNABLE_COLUMNS[1:]])
    )


def assignable_places(gazetteer: DataFrame, charter: CharterList) -> DataFrame:
    """Clean, exportable places, one row per id: the input of every catchment run."""
    return one_row_per_place(exportable(clean_places(gazetteer, charter)))
