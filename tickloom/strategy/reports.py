"""Strategy and signal performance reports, in futures points or option premiums, excluding trading costs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    isnotnull,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tickloom.functions.clock import MINUTE, date_of, add_seconds
from tickloom.operators.feed import with_last_quote
from tickloom.sources.scratch import checkpoint
from tickloom.strategy.positions import DAY_EXIT_REASON, STOP_HIT, trade_events, trades
from tickloom.strategy.settings import Settings
from tickloom.strategy.signals import build_signal_series, side_name_sql

_PNL_POINTS = (
    "round(IF(side = 'BUY', exit_price - entry_price, entry_price - exit_price), 2)"
)


def _performance_aggregates() -> list[Column]:
    return [
        expr("count(*) AS n_trades"),
        expr(f"count_if({_PNL_POINTS} > 0) AS n_wins"),
        expr(f"count_if(reason = '{STOP_HIT}') AS n_stopped"),
        expr(f"round(sum({_PNL_POINTS}), 2) AS points"),
    ]


def compute_daily_performance(closed_trades: DataFrame) -> DataFrame:
    """Compute P&L, cumulative P&L and drawdown for each symbol and day with trades."""
    cumulative_window = Window.partitionBy("symbol").orderBy("session_date")
    peak = greatest(F.max("total_points").over(cumulative_window), lit(0.0))
    return (
        closed_trades.groupBy("symbol", date_of("entry_ts").alias("session_date"))
        .agg(*_performance_aggregates())
        .withColumn("total_points", F.round(F.sum("points").over(cumulative_window), 2))
        .withColumn("drawdown", F.round(peak - col("total_points"), 2))
    )


def compare_settings(
    series: DataFrame, subscriptions: DataFrame, settings: Sequence[Settings]
) -> DataFrame:
    """Backtest all settings in one pass over the series and rank them per symbol (``place`` 1 is the best)."""
    closed_trades = trades(
        trade_events(
            build_signal_series(series, settings), subscriptions, len(settings)
        ),
        keep=["setting"],
    )
    results = (
        closed_trades.groupBy("symbol", "setting")
        .agg(*_performance_aggregates())
        .drop("n_stopped")
    )
    settings_sql = ", ".join(
        f"struct({index}L AS setting, {setting.band_period} AS band_period, {setting.band_multiplier}D AS band_multiplier)"
        for index, setting in enumerate(settings)
    )
    candidates = (
        series.select("symbol")
        .distinct()
        .selectExpr("symbol", f"inline(array({settings_sql}))")
    )
    rank_window = Window.partitionBy("symbol").orderBy(
        desc("points"), "band_period", "band_multiplier"
    )
    scored = (
        candidates.join(results, ["symbol", "setting"], "left")
        .drop("setting")
        .fillna(0)
    )
    return scored.withColumn("place", row_number().over(rank_window))


def compute_forward_returns(
    series: DataFrame, horizons: Sequence[int], settings: Settings = Settings()
) -> DataFrame:
    """Compute the final, best and worst return in points for each signal and horizon (in bars).

    Returns are null when the horizon extends past the end of the signal's session.
    """
    session_window = Window.partitionBy("symbol", "session_date").orderBy("ts")

    def build_horizon_stats(horizon: int) -> Column:
        forward_window = session_window.rowsBetween(1, horizon)
        return struct(
            lit(horizon).alias("horizon"),
            lead("close", horizon).over(session_window).alias("last"),
            F.max("high").over(forward_window).alias("highest"),
            F.min("low").over(forward_window).alias("lowest"),
        )

    def pnl_sql(long_exit: str, short_exit: str) -> str:
        return f"IF(last IS NULL, NULL, IF(signal.side > 0, {long_exit} - close, close - {short_exit}))"

    return (
        build_signal_series(series, [settings])
        .rows.withColumn("session_date", date_of())
        .withColumn("spans", array(*map(build_horizon_stats, horizons)))
        .filter("signal IS NOT NULL")
        .selectExpr("*", "inline(spans)")
        .selectExpr(
            "symbol",
            "ts",
            "horizon",
            f"{side_name_sql('signal.side')} AS side",
            f"{pnl_sql('last', 'last')} AS points",
            f"{pnl_sql('highest', 'lowest')} AS best_points",
            f"{pnl_sql('lowest', 'highest')} AS worst_points",
        )
    )


def compute_excursions(closed_trades: DataFrame, series: DataFrame) -> DataFrame:
    """Compute each trade's OHLC and maximum favourable and adverse excursion, from after entry through exit.

    A symbol has at most one open trade, so each bar is assigned to the day's latest trade entered before it.
    """
    last_bar_ts = add_seconds(
        "exit_ts", when(col("reason") == DAY_EXIT_REASON, -MINUTE).otherwise(0)
    )
    trade = struct("entry_ts", "side", "entry_price", last_bar_ts.alias("until"))
    entries = closed_trades.select(
        "symbol", col("entry_ts").alias("ts"), trade.alias("entered")
    )
    session_window = Window.partitionBy("symbol", "session_date").orderBy(
        "ts", isnotnull("entered")
    )
    bar_ts = "IF(entered IS NULL, ts, NULL)"
    ranges = (
        series.unionByName(entries, allowMissingColumns=True)
        .withColumn("session_date", date_of())
        .withColumn("trade", last("entered", ignorenulls=True).over(session_window))
        .filter("entered IS NOT NULL OR ts <= trade.until")
        .groupBy("symbol", "session_date", "trade")
        .agg(
            expr("count(close) AS n_bars"),
            expr(f"min_by(open, {bar_ts}) AS open"),
            expr(f"max_by(close, {bar_ts}) AS close"),
            expr(
                "min(struct(-high AS depth, ts, high)) FILTER (WHERE entered IS NULL) AS top"
            ),
            expr("min(struct(low, ts)) FILTER (WHERE entered IS NULL) AS bottom"),
        )
    )
    return ranges.select("*", "trade.*").selectExpr(
        *(
            "symbol",
            "entry_ts",
            "side",
            "n_bars",
            "open",
            "top.high",
            "bottom.low",
            "close",
        ),
        "top.ts AS high_ts",
        "bottom.ts AS low_ts",
        "IF(side = 'BUY', top.high - entry_price, entry_price - bottom.low) AS best_points",
        "IF(side = 'BUY', bottom.low - entry_price, entry_price - top.high) AS worst_points",
    )


def compute_option_pnl(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute both premiums, monetary P&L and the symbol's cumulative P&L per trade in ``build_option_orders``.

    Orders execute at the end of their bar (day exits immediately) at the latest quote from the same day. If
    either order has no quote, the P&L is null and does not contribute to the total.
    """
    executed_at = add_seconds(
        "ts", when(col("reason") == DAY_EXIT_REASON, 0).otherwise(MINUTE)
    )
    keyed_orders = orders.withColumns(
        {
            "exchange": lit("NFO"),
            "feed_token": expr("string(token)"),
            "executed": executed_at,
        }
    )
    priced_orders = with_last_quote(
        checkpoint(keyed_orders), quotes, ["exchange", "feed_token"], "executed"
    )
    premiums = (
        expr(
            f"max(quote.{field}) FILTER (WHERE action = '{action}' AND is_fresh) AS {action.lower()}_{name}"
        )
        for action in ("BUY", "SELL")
        for field, name in (("ltp", "premium"), ("received_at", "quoted_at"))
    )
    cumulative_pnl = F.sum("pnl").over(Window.partitionBy("symbol").orderBy("entry_ts"))
    return (
        priced_orders.withColumn(
            "is_fresh", date_of("quote.received_at") == date_of("executed")
        )
        .groupBy("symbol", "entry_ts", "token", "qty")
        .agg(*premiums)
        .withColumn("pnl", expr("qty * (sell_premium - buy_premium)"))
        .withColumn("total_pnl", coalesce(cumulative_pnl, lit(0.0)))
    )
