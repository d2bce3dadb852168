"""Charter names matched after folding case, outer blanks and Unicode form."""

from hinterland.operators.cleaning import CharterList
from hinterland.operators.profiles import folded_name_matches
from hinterland.schema import GAZETTEER_COLUMNS, GAZETTEER_SCHEMA


def _gaz(spark, rows):
    full = []
    for gid, name, code in rows:
        vals = dict.fromkeys(GAZETTEER_COLUMNS)
        vals.update(geonameid=gid, name=name, asciiname=name, population=100, feature_class="P",
                    feature_code=code, admin2_code="A")
        full.append(tuple(vals[c] for c in GAZETTEER_COLUMNS))
    return spark.createDataFrame(full, GAZETTEER_SCHEMA)


def test_folding_finds_what_exact_matching_misses(spark):
    gaz = _gaz(spark, [
        (1, "Warszawa", "PPLC"),        # exact: not reported
        (2, " warszawa ", "PPL"),       # case and outer blanks
        (3, "Krako\u0301w", "PPL"),     # decomposed accent (NFD)
        (4, "KRAKÓW", "PPL"),
        (5, "Kraków", "PPLX"),          # not an inhabited kind
        (6, "Krakowiec", "PPL"),        # different name
        (7, None, "PPL"),
        (2, " warszawa ", "PPL"),       # a repeated row stays repeated
    ])
    got = sorted(tuple(r) for r in folded_name_matches(gaz, CharterList(["Warszawa", "Kraków"])).collect())
    assert got == [
        (2, " warszawa ", "Warszawa", "A", 100),
        (2, " warszawa ", "Warszawa", "A", 100),
        (3, "Krako\u0301w", "Kraków", "A", 100),
        (4, "KRAKÓW", "Kraków", "A", 100),
    ]
