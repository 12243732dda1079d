"""Column expressions that standardise identifiers and classify rurality codes.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_DIGITS = r"[^0-9]"
# Characters removed from both ends of codes and names.
_WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_pad(c: Column | str, width: int) -> Column:
    """Left-pad with zeros to ``width``; longer text is kept whole.

    Spark's ``lpad`` truncates text longer than the target, so the target is
    the larger of the width and the text's own length.
    """
    c = _col(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), "0")


def strip_space(c: Column | str) -> Column:
    """Remove white space at both ends."""
    return F.btrim(_col(c), F.lit(_WHITE_SPACE))


def clean_state_code(c: Column | str) -> Column:
    """Two-letter state codes arrive padded or in lower case."""
    return F.upper(strip_space(c))


def has_digit(c: Column | str) -> Column:
    """True when the text holds an ASCII digit, i.e. when it normalises to a code."""
    return _col(c).rlike("[0-9]")


def normalize_npi(c: Column | str) -> Column:
    """Provider id: ASCII digits only, padded to ten, never truncated.

    Null when the value is null or holds no digit.
    """
    digits = F.nullif(F.regexp_replace(_col(c), _NON_DIGITS, ""), F.lit(""))
    return zero_pad(digits, 10)


def normalize_zip(c: Column | str) -> Column:
    """Five-digit ZIP: the first five ASCII digits, left-padded with zeros.

    ``04330-1234`` gives ``04330``, ``501`` gives ``00501`` and ``501.0``
    gives ``05010``.  Null when the value holds no digit.
    """
    digits = F.nullif(F.regexp_replace(_col(c), _NON_DIGITS, ""), F.lit(""))
    return F.lpad(F.substring(digits, 1, 5), 5, "0")


def compose_fips(state: Column | str, county: Column | str) -> Column:
    """County FIPS: state padded to two, county padded to three, joined.

    Nothing is cleaned or truncated; null when either part is null.
    """
    return F.concat(zero_pad(state, 2), zero_pad(county, 3))


# Published primary rurality (RUCA) codes and the four classes they fall in.
RUCA_CATEGORY_CODES = {
    "Metropolitan": [1.0, 1.1, 2.0, 2.1, 3.0],
    "Micropolitan": [4.0, 4.1, 5.0, 5.1, 6.0],
    "Small Town": [7.0, 7.1, 7.2, 7.3, 7.4],
    "Rural": [8.0, 8.1, 8.2, 8.3, 8.4, 9.0, 9.1, 9.2,
              10.0, 10.1, 10.2, 10.3, 10.4, 10.5, 10.6],
}

# The same codes mapped to their commuting-flow labels.
RUCA_DETAIL_LABELS = {
    "Metropolitan - Urban core": [1.0, 1.1],
    "Metropolitan - Suburban": [2.0, 2.1],
    "Metropolitan - Large town": [3.0],
    "Micropolitan - Urban core": [4.0, 4.1],
    "Micropolitan - Suburban": [5.0, 5.1],
    "Micropolitan - Large town": [6.0],
    "Small town - Low commuting": [7.0, 7.1],
    "Small town - High commuting": [7.2, 7.3, 7.4],
    "Rural - Low commuting": [8.0, 8.1],
    "Rural - High commuting": [8.2, 8.3, 8.4],
    "Rural - Primary flow to tract outside UA/UC": [9.0, 9.1, 9.2],
    "Rural - No commuting": [10.0, 10.1, 10.2, 10.3, 10.4, 10.5, 10.6],
}

UNKNOWN = "Unknown"


def _lookup(c: Column, table: dict[str, list[float]]) -> Column:
    expr = None
    for label, codes in table.items():
        cond = c.isin(*codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN))


def ruca_category(c: Column | str) -> Column:
    """Four-class rurality by exact lookup of the published code list."""
    return _lookup(_col(c).cast("double"), RUCA_CATEGORY_CODES)


def ruca_detail(c: Column | str) -> Column:
    """Twelve commuting labels by exact lookup; anything else is Unknown."""
    return _lookup(_col(c).cast("double"), RUCA_DETAIL_LABELS)


def ruca_class_by_range(c: Column | str) -> Column:
    """Rurality class by closed ranges of the primary code.

    1-3 Metropolitan, 4-6 Micropolitan, 7-7.4 Small Town, 8 and over Rural;
    codes between the bands, below 1, or null are Unknown.
    """
    c = _col(c).cast("double")
    return (
        F.when(c.between(1, 3), "Metropolitan")
        .when(c.between(4, 6), "Micropolitan")
        .when(c.between(7, 7.4), "Small Town")
        .when(c >= 8, "Rural")
        .otherwise(UNKNOWN)
    )
