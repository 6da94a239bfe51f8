"""Exact money arithmetic in integer cents.

Averages of doubles rounded to two places differ between engines on half-cent values,
so amounts are first rounded half-up to cents (from their shortest decimal form), summed
as exact integers, and averaged with integer half-up division.
"""
from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def to_cents(amount: Column) -> Column:
    """A positive double amount rounded half-up to whole cents, as BIGINT; NULL for one too
    large for the money type."""
    return (amount.try_cast(MONEY_TYPE) * F.lit(100)).cast("long")


def all_cents(value: Column, cents: Column) -> Column:
    """The aggregate ``value`` of a group's ``cents``, or NULL if one of them was too large.

    A total that leaves out an amount would look right and be wrong; a missing one is caught
    by the serving checks.
    """
    return F.when(F.count(cents) == F.count(F.lit(1)), value)


def sum_cents(cents: Column) -> Column:
    """The exact total of a group's cents; NULL if it or one of them is too large."""
    return all_cents(F.try_sum(cents), cents)


def cents_to_decimal(cents: Column, type_name: str = MONEY_TYPE) -> Column:
    """Integer cents as an exact DECIMAL with two places; NULL for more than it holds."""
    return (cents.cast("decimal(38,0)") / F.lit(100)).try_cast(type_name)


def avg_cents_half_up(total_cents: Column, n: Column) -> Column:
    """``total_cents / n`` rounded half-up to a whole cent (non-negative totals)."""
    n = n.cast("long")
    rest = F.pmod(total_cents, n)
    return F.when(n > 0, F.call_function("div", total_cents, n) + F.when(rest >= n - rest, 1).otherwise(0))
