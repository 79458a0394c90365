"""Column expressions shared by every operator."""

from hidromet.functions.measures import (
    exact_mean,
    exact_rounded_mean,
    rounded_sum,
)
from hidromet.functions.names import fold_key, normalize_key
from hidromet.functions.periods import bimester, with_period
from hidromet.functions.stats import guarded_pearson

__all__ = [
    "bimester",
    "exact_mean",
    "exact_rounded_mean",
    "fold_key",
    "guarded_pearson",
    "normalize_key",
    "rounded_sum",
    "with_period",
]
