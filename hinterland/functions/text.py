"""Strict parsing of numbers and dates held as text, and name folding.

Spark's own casts are lenient in ways the hand-off and change files must not
be: they trim blanks, accept 'Infinity' and round fractions. Each parser here
checks the text against a pattern first and only then casts, so anything that
does not match becomes NULL. All are native Column expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Optional sign and digits: a whole number as written in the dump.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# Optional sign, digits with an optional dot part (or a dot and digits), and
# an optional exponent: a decimal number with a dot.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A calendar date written yyyy-MM-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_whole(text, type_name: str = "bigint") -> Column:
    """Optional-sign digit string within the range of type_name, else NULL."""
    t = _col(text)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(type_name))


def parse_decimal(text) -> Column:
    """Decimal number with a dot and optional exponent; 'NaN' in any case is NaN."""
    t = _col(text)
    return (
        F.when(F.lower(t) == "nan", F.lit(float("nan")))
        .when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))
    )


def parse_whole_decimal(text) -> Column:
    """A decimal number whose value is whole and fits in 64 bits, as bigint.

    '1234.0' is 1234 and '1.5e5' is 150000; '12.5' and 'abc' are NULL.
    The value goes through an exact decimal so no digit is lost to a double.
    """
    t = _col(text)
    number = F.when(t.rlike(DECIMAL_NUMBER), t)
    fraction = F.regexp_extract(number, r"\.([0-9]*)", 1)
    digits = F.concat(F.regexp_extract(number, r"^[+-]?([0-9]*)", 1), fraction)
    exponent = F.coalesce(F.regexp_extract(number, r"[eE]([+-]?[0-9]+)", 1).try_cast("int"), F.lit(0))
    significant = F.regexp_replace(digits, r"0+\z", "")
    # Whole if the places behind the point are all closing zeros.
    zeros = F.length(digits) - F.length(significant)
    whole = (significant == "") | (F.length(fraction) - exponent <= zeros)
    return F.when(whole, number.try_cast("decimal(38,18)").try_cast("bigint"))


def parse_iso_date(text) -> Column:
    """A valid yyyy-MM-dd calendar date as a date; anything else is NULL."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


@F.pandas_udf(T.StringType())
def _nfc(texts: pd.Series) -> pd.Series:
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def fold_name(text) -> Column:
    """Text folded for loose comparison: Unicode NFC, outer blanks trimmed, lower case.

    Spark has no built-in Unicode normalisation, so NFC runs in an
    Arrow-batched pandas function; trimming and lower case stay native.
    Lower case is applied after NFC, as both orders agree for composed text.
    """
    return F.lower(F.trim(_nfc(_col(text))))
