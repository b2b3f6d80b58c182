"""Declared levels of the three ordered customer tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Declared tier levels, lowest first, compared exactly (case and spaces matter).
TIER_LEVELS: dict[str, tuple[str, ...]] = {
    "customer_segment": ("inactive", "occasional", "regular", "power"),
    "clv_segment": ("Bronze", "Silver", "Gold", "Platinum"),
    "income_bracket": ("Low", "Medium", "High", "Very High"),
}


def level_rank(value: Column, levels: tuple[str, ...]) -> Column:
    """1-based position of ``value`` among ``levels``; NULL when it is not a declared level."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), value)
    return F.when(pos > 0, pos.cast("int"))


def declared_level(value: Column, levels: tuple[str, ...]) -> Column:
    """``value`` when it is a declared level, else NULL."""
    return F.when(value.isin(*levels), value)


def tier(column: str) -> Column:
    """The named tier column reduced to its declared levels."""
    return declared_level(F.col(column), TIER_LEVELS[column]).alias(column)


def tier_rank(column: str) -> Column:
    """The named tier's rank 1..4, NULL for undeclared values."""
    return level_rank(declared_level(F.col(column), TIER_LEVELS[column]), TIER_LEVELS[column]).alias(
        f"{column}_rank"
    )
