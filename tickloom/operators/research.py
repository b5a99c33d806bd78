"""Indicator evaluation: trend segmentation and rank correlation with forward returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lead, lit, nanvl, struct, when

from tickloom.functions import clock
from tickloom.functions.columns import Key, names
from tickloom.operators import indicators as ta
from tickloom.operators.bars import (
    HAS_ALL_PRICES,
    INSTRUMENT,
    PRICES,
    complete,
    price_aggregates,
    with_vwap,
)
from tickloom.operators.ranks import rank_sums
from tickloom.operators.series import Series
from tickloom.operators.skew import Census, Ordering
from tickloom.sources.scratch import written

HORIZONS = (1, 5, 15)

# SQL expression for each indicator, normalised to be comparable across instruments.
INDICATOR_EXPRS = {
    "rsi": "rsi",
    "macd": "try_divide(100 * histogram, close)",
    "vwap": "try_divide(100 * (close - vwap), close)",
    "sma": "try_divide(100 * (close - sma), close)",
}


def trend_legs(bars: DataFrame, period: int = 14, multiplier: float = 3) -> DataFrame:
    """Return each consecutive run of one Supertrend direction, with its price range and its P&L in ``points``.

    A reversal is known only once its bar has closed, so a leg is entered at the open of the bar after its first, and
    exited at the next leg's entry. Neither a long series nor a long leg has to fit in a single task.
    """
    key_stats = Census.of(bars, INSTRUMENT)

    def prepare_ordering(df: DataFrame, order_col: str) -> tuple[DataFrame, Ordering]:
        df = written(df, "trends") if key_stats.has_hot_key else df
        return df, Ordering.of(df, INSTRUMENT, order_col, key_stats)

    with_supertrend = (
        Series.of(complete(bars), census=key_stats)
        .compute(ta.supertrend(period, multiplier), keep=PRICES)
        .rows
    )
    trend_bars = with_supertrend.withColumns(
        {"second": clock.epoch_seconds("ts"), "bar": struct("ts", "direction")}
    )
    trend_bars, time_order = prepare_ordering(trend_bars, "second")
    reversal_ts = expr(
        "IF(direction IS NOT NULL AND direction IS DISTINCT FROM before.direction, ts, NULL)"
    )
    with_reversals = time_order.with_previous(trend_bars, "bar", "before").withColumn(
        "turn", reversal_ts
    )
    with_last_reversal = time_order.with_last_before(
        with_reversals, {"last_turn": "turn"}
    )

    # A bar can belong to one leg and also supply the entry price for that leg or the previous one.
    member_fields = "IF(direction IS NULL, NULL, coalesce(turn, last_turn)) AS start_ts, true AS is_member"
    entry_fields = (
        "IF(last_turn = before.ts, last_turn, NULL) AS start_ts, false AS is_member"
    )
    exploded = with_last_reversal.selectExpr(
        "*", f"inline(array(struct({member_fields}), struct({entry_fields})))"
    ).dropna(subset="start_ts")
    member_exprs = (
        f"IF(is_member, {name}, NULL) AS {name}"
        for name in ("ts", "direction", *PRICES)
    )
    leg_rows = exploded.selectExpr(
        INSTRUMENT,
        "start_ts",
        *member_exprs,
        "IF(is_member, NULL, open) AS entry_price",
    )
    legs = leg_rows.groupBy(INSTRUMENT, "start_ts").agg(
        *map(
            expr,
            ("max(ts) AS end_ts", "max(direction) AS direction", "count(ts) AS n_bars"),
        ),
        *price_aggregates(),
        expr("max(entry_price) AS entry_price"),
    )
    entries = legs.withColumns(
        {"age": -clock.epoch_seconds("start_ts"), "entry": struct("entry_price")}
    )
    entries, desc_order = prepare_ordering(entries, "age")
    return desc_order.with_previous(entries, "entry", "next").selectExpr(
        *legs.columns,
        "next.entry_price AS exit_price",
        "IF(direction = 'up', next.entry_price - entry_price, entry_price - next.entry_price) AS points",
    )


def rank_correlation(df: DataFrame, key: Key, first: Key, second: Key) -> DataFrame:
    """Compute ``n_rows`` and Spearman's ``rank_corr`` per key for two columns cast to double; null if one is constant.

    Either side may be a list of columns. Each pair then gets a row, with its names in ``first`` and ``second``. Nulls
    are dropped pairwise. The result is exact, and ties get their average rank.
    """
    key = names(key)
    sides = {"first": first, "second": second}
    label_cols = [
        lit(list(cols))[col(side)].alias(side)
        for side, cols in sides.items()
        if not isinstance(cols, str)
    ]
    correlation = expr("try_divide(joint, sqrt(first_own * second_own)) AS rank_corr")
    return rank_sums(df, key, names(first), names(second)).select(
        *key, *label_cols, "n_rows", correlation
    )


def indicator_rank_correlations(
    bars: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute the rank correlation of each of the `INDICATOR_EXPRS` with forward returns, per date and horizon.

    Horizons are measured in bars, and all instruments are pooled. A bar is included if it has an indicator value, a
    positive close and a bar at that horizon on the same date.
    """
    key_stats = Census.of(bars, INSTRUMENT)
    closes = bars.selectExpr(
        INSTRUMENT, "ts", "close", "volume", f"{HAS_ALL_PRICES} AS is_complete"
    )
    with_averages = (
        Series.of(
            with_vwap(closes, census=key_stats), has_repeats=False, census=key_stats
        )
        .compute(ta.sma())
        .rows
    )

    day_window = Window.partitionBy(INSTRUMENT, "session_date").orderBy("ts")
    close = col("close")
    forward_returns = {
        str(n): when(close > 0, lead(close, n).over(day_window) / close)
        for n in horizons
    }
    features = Series.of(
        with_averages.filter("is_complete").withColumns(forward_returns),
        has_repeats=False,
        census=key_stats,
    )
    features = features.compute(
        ta.rsi(),
        ta.macd(),
        keep=["session_date", "close", "vwap", "sma", *forward_returns],
    ).rows

    value_cols = {
        name: expr(f"round({sql}, 6)") for name, sql in INDICATOR_EXPRS.items()
    } | {n: col(n) for n in forward_returns}
    nan_to_null_cols = (
        nanvl(column, lit(None)).alias(name) for name, column in value_cols.items()
    )
    observations = features.filter("close > 0").select(
        "session_date", *nan_to_null_cols
    )
    return rank_correlation(
        observations, "session_date", list(INDICATOR_EXPRS), list(forward_returns)
    ).selectExpr(
        "session_date",
        "first AS indicator",
        "int(second) AS horizon",
        "n_rows AS n_bars",
        "rank_corr",
    )
