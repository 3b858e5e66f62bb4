"""Trimming, padding and null markers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers that spreadsheets, databases and DataFrame libraries write to CSV.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def tidy(text: Column | str) -> Column:
    """Strip and lowercase a label, preserving accents and internal whitespace."""
    return F.lower(strip(text))


def zero_pad(text: Column | str, width: int) -> Column:
    """Left-pad with zeros. Unlike plain ``lpad``, this never truncates a longer value."""
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def matches(text: Column, pattern: str) -> Column:
    """Check whether the stripped text fully matches ``pattern``."""
    return text.rlike(_full_match_pattern(pattern))


def extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the stripped text if it fully matches ``pattern``, otherwise null."""
    return F.get(F.regexp_extract_all(text, F.lit(_full_match_pattern(pattern))), 0)


def null_if_marker(value: Column) -> Column:
    """Replace a CSV value with null if it is empty or exactly matches one of ``NULL_MARKERS``."""
    markers = F.split(F.lit(",".join(NULL_MARKERS)), ",")
    return F.when(~F.array_contains(markers, value), value)


def first_matching_label(
    conditions: dict[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(otherwise))


def _full_match_pattern(pattern: str) -> str:
    return rf"\A\p{{IsWhite_Space}}*+({pattern})\p{{IsWhite_Space}}*+\z"
