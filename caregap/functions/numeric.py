"""Ratios and rounding that give the same digits on every engine.

``round_half_up`` scales, rounds to a whole number and scales back.  Rounding
a double to a whole number agrees across engines, whereas rounding to places
directly may not (1.005 is stored just below the half).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str) -> Column:
    """Double division; null when the divisor is zero or null."""
    den = _col(den).cast("double")
    return F.when(den != 0, _col(num).cast("double") / den)


def round_half_up(c: Column | str, places: int) -> Column:
    """Round a double half away from zero to ``places`` decimals."""
    scale = float(10 ** places)
    return F.round(_col(c).cast("double") * scale, 0) / scale


def to_money(c: Column | str, precision: int = 10) -> Column:
    """Round half up to cents and store as ``decimal(precision, 2)``."""
    return round_half_up(c, 2).cast(f"decimal({precision},2)")


def mean(c: Column | str) -> Column:
    """Mean as a double, also for decimal inputs."""
    return F.avg(_col(c).cast("double"))
