"""Support and resistance levels from the previous day's prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, inline, lag

from tickloom.functions.clock import date_of
from tickloom.functions.columns import Key, names
from tickloom.functions.prices import PRICE_TOLERANCE
from tickloom.operators.bars import (
    INSTRUMENT,
    partition_by_day,
    complete,
    price_aggregates,
    summarise_days,
)


def _symmetric_levels(centre: str, offsets: dict[int, str]) -> dict[str, str]:
    """Build SQL for numbered resistance and support levels at the given offsets above and below ``centre``."""
    return {
        f"{side}{level_number}": f"{centre} {sign} {offset}"
        for level_number, offset in offsets.items()
        for side, sign in (("r", "+"), ("s", "-"))
    }


def _levels_beyond_range(level_number: int, factor: int) -> dict[str, str]:
    return {
        f"r{level_number}": f"H + {factor} * (pivot_point - L)",
        f"s{level_number}": f"L - {factor} * (H - pivot_point)",
    }


_TYPICAL_PRICE_PIVOT = {"pivot_point": "(H + L + C) / 3"}
_R1_S1_LEVELS = {"r1": "2 * pivot_point - L", "s1": "2 * pivot_point - H"}

# Each family's levels as SQL over the previous day's H, L and C, the current day's open O, and earlier levels.
PIVOT_FAMILIES = {
    "standard": {
        **_TYPICAL_PRICE_PIVOT,
        "tc": "greatest((H + L) / 2, 2 * pivot_point - (H + L) / 2)",
        "bc": "least((H + L) / 2, 2 * pivot_point - (H + L) / 2)",
        **_R1_S1_LEVELS,
        **_symmetric_levels("pivot_point", {2: "(H - L)"}),
        **_levels_beyond_range(3, 2),
        **_levels_beyond_range(4, 3),
        **_levels_beyond_range(5, 4),
    },
    "classic": {
        **_TYPICAL_PRICE_PIVOT,
        **_R1_S1_LEVELS,
        **_symmetric_levels(
            "pivot_point", {2: "(H - L)", 3: "2 * (H - L)", 4: "3 * (H - L)"}
        ),
    },
    "demark": {
        "pivot_point": "IF(O >= C, C + 2 * H + L, H + 2 * L + C) / 4",
        **_R1_S1_LEVELS,
    },
    "woodie": {
        "pivot_point": "(H + L + 2 * O) / 4",
        **_R1_S1_LEVELS,
        **_symmetric_levels("pivot_point", {2: "(H - L)"}),
        **_levels_beyond_range(3, 2),
        # The trading desk defines S4 as one daily range above S3, not below it.
        "r4": "r3 + (H - L)",
        "s4": "s3 + (H - L)",
    },
    "fibonacci": {
        **_TYPICAL_PRICE_PIVOT,
        **_symmetric_levels(
            "pivot_point", {1: "0.382 * (H - L)", 2: "0.618 * (H - L)", 3: "(H - L)"}
        ),
    },
    "camarilla": {
        **_TYPICAL_PRICE_PIVOT,
        **_symmetric_levels(
            "C", {n: f"1.1 * (H - L) / {k}" for n, k in enumerate((12, 6, 4, 2), 1)}
        ),
    },
}


def daily_levels(
    history: DataFrame, family: str = "standard", key: Key = INSTRUMENT
) -> DataFrame:
    """Return one row of pivot levels per series and ``session_date`` that has an earlier complete day.

    ``history`` may contain bars of any period. The previous day is the most recent one with all four OHLC prices.
    """
    daily_bars = history.groupBy(*names(key), date_of().alias("session_date")).agg(
        *price_aggregates()
    )
    return _compute_levels(daily_bars, family, names(key))


def _compute_levels(daily_bars: DataFrame, family: str, key: list[str]) -> DataFrame:
    window = Window.partitionBy(*key).orderBy("session_date")
    prev_prices = [
        lag(price).over(window).alias(price[0].upper())
        for price in ("high", "low", "close")
    ]
    prices = (
        complete(daily_bars)
        .select(*key, "session_date", col("open").alias("O"), *prev_prices)
        .filter("H IS NOT NULL")
    )
    return prices.selectExpr(
        *key,
        "session_date",
        *(f"{sql} AS {level}" for level, sql in PIVOT_FAMILIES[family].items()),
    )


def _bars_and_levels(
    bars: DataFrame, family: str, key: Key
) -> tuple[DataFrame, DataFrame]:
    """Return `partition_by_day` and `daily_levels` of the bars. One scan yields both levels and daily row counts."""
    daily_bars, key_stats = summarise_days(bars, *price_aggregates(), key=key)
    return partition_by_day(bars, key, key_stats), _compute_levels(
        daily_bars, family, names(key)
    )


def with_pivots(
    bars: DataFrame,
    family: str = "standard",
    levels: Sequence[str] | None = None,
    history: DataFrame | None = None,
    key: Key = INSTRUMENT,
) -> DataFrame:
    """Deduplicate the bars and add the pivot levels for each bar's date, or nulls if that date has none.

    ``levels`` selects a subset of the family's levels. They are computed from ``history`` if given, else from ``bars``.
    """
    join_keys = [*names(key), "session_date"]
    if history is None:
        deduped_bars, pivot_levels = _bars_and_levels(bars, family, key)
    else:
        deduped_bars = partition_by_day(bars, key)
        pivot_levels = daily_levels(history, family, key)
    return deduped_bars.join(
        pivot_levels.select(*join_keys, *(levels or PIVOT_FAMILIES[family])),
        join_keys,
        "left",
    ).drop("session_date")


def level_touches(
    bars: DataFrame, family: str = "standard", key: Key = INSTRUMENT
) -> DataFrame:
    """Count the bars whose range includes each level, per series and day, with the first and last touch times."""
    day_keys = [*names(key), "session_date"]

    def build_summary_sql(level: str) -> str:
        touch_ts = f"IF({level} BETWEEN low - {PRICE_TOLERANCE} AND high + {PRICE_TOLERANCE}, ts, NULL)"
        return f"""struct('{level}' AS level_name, max({level}) AS level_price, count({touch_ts}) AS n_touches,
                          min({touch_ts}) AS first_touch, max({touch_ts}) AS last_touch)"""

    summaries = expr(
        f"array({', '.join(map(build_summary_sql, PIVOT_FAMILIES[family]))}) AS levels"
    )
    deduped_bars, levels = _bars_and_levels(bars, family, key)
    return (
        deduped_bars.join(levels, day_keys)
        .groupBy(*day_keys)
        .agg(summaries)
        .select(*day_keys, inline("levels"))
    )
