"""Tick size rounding and strike price arithmetic."""

from math import floor

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    lit,
    rint,
    try_divide,
    when,
)

from tickloom.functions.columns import ColumnOrName, column

# Prices closer than this are treated as equal in comparisons that are sensitive to floating-point error.
PRICE_TOLERANCE = 1e-6

# Euclid's algorithm terminates within this many steps for any two 64-bit integers.
_MAX_GCD_STEPS = 92


def floor_to_tick(price: ColumnOrName) -> Column:
    """Round a price down to the 0.05 tick size.

    Binary floating-point arithmetic is intentional, to keep stored candles reproducible: some prices that
    are already a multiple of 0.05 drop one tick (1.15 becomes 1.10). The rounding is still monotonic.
    """
    return F.floor(rint(column(price) * 100) / 100 * 100 / 5).cast("double") * 5 / 100


def floor_to_tick_scalar(price: float) -> float:
    """Scalar version of ``floor_to_tick`` with bit-identical results."""
    return floor(round(price * 100.0) / 100 * 100.0 / 5.0) * 5 / 100


def floor_to_tick_array(prices: np.ndarray) -> np.ndarray:
    """NumPy version of ``floor_to_tick`` with bit-identical results."""
    return np.floor(np.rint(prices * 100) / 100 * 100 / 5) * 5 / 100


def strike_from_atm(
    price: ColumnOrName, step: ColumnOrName, offset: Column | int = 0
) -> Column:
    """Return the strike ``offset`` steps from the at-the-money strike, which is found by rounding half to even."""
    step = column(step)
    return F.round((rint(try_divide(price, step)) + offset) * step, 2)


def gcd(numbers: ColumnOrName) -> Column:
    """Return the greatest common divisor of an array of non-negative BIGINT values, or 0 if it is empty."""

    def euclid_step(pair: Column, _: Column) -> Column:
        return when(pair[1] == 0, pair).otherwise(array(pair[1], pair[0] % pair[1]))

    def pairwise_gcd(a: Column, b: Column) -> Column:
        return aggregate(
            array_repeat(lit(0), _MAX_GCD_STEPS), array(a, b), euclid_step
        )[0]

    return aggregate(numbers, lit(0).cast("bigint"), pairwise_gcd)
