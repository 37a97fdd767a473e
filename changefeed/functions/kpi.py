"""Dashboard figures derived from a total and a bot count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def human_edit_count(total: Column, bots: Column) -> Column:
    """Total minus bots, floored at 0."""
    return F.greatest(total - bots, F.lit(0).cast("bigint"))


def bot_percentage(total: Column, bots: Column) -> Column:
    """Bot share of the total in percent, to one decimal; 0.0 for no events.

    Computed in exact integer arithmetic, ``(2000*bots + total) div (2*total)``
    tenths, so halves always round up instead of depending on the binary value
    of the quotient.
    """
    def whole(c: Column) -> Column:
        return c.cast("decimal(24,0)")

    doubled = whole(total) * 2
    above = whole(bots) * 2000 + whole(total)
    tenths = (above - above % F.when(total > 0, doubled)) / doubled
    return F.when(total > 0, F.round(tenths).cast("double") / 10.0).otherwise(F.lit(0.0))
