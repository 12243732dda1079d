"""Column expressions: identifier standardisation, rurality codes, ratios."""

from caregap.functions.codes import (
    clean_state_code,
    compose_fips,
    normalize_npi,
    normalize_zip,
    ruca_category,
    ruca_class_by_range,
    ruca_detail,
    strip_space,
    zero_pad,
)
from caregap.functions.numeric import mean, ratio, round_half_up, to_money

__all__ = [
    "clean_state_code",
    "compose_fips",
    "normalize_npi",
    "normalize_zip",
    "ruca_category",
    "ruca_class_by_range",
    "ruca_detail",
    "strip_space",
    "zero_pad",
    "mean",
    "ratio",
    "round_half_up",
    "to_money",
]
