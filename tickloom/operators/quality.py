"""Data quality checks for historical bars and the live tick feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    lit,
    percentile_approx,
    when,
)

from tickloom.functions import clock
from tickloom.market import SESSION_CLOSE, SESSION_OPEN
from tickloom.operators.bars import HAS_ALL_PRICES, INSTRUMENT, count_rows_per_day
from tickloom.operators.joins import lookup_join
from tickloom.sources.scratch import checkpoint

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# 2^14 registers per HyperLogLog sketch give a standard error of about 0.8%.
_SKETCH_BITS = 14


def audit_bars(bars: DataFrame) -> DataFrame:
    """Count duplicates, bars with null prices, out-of-session bars and missing minutes per instrument and day."""
    day_keys = [INSTRUMENT, "session_date"]
    session_minutes = (
        clock.seconds(SESSION_CLOSE) - clock.seconds(SESSION_OPEN)
    ) // clock.MINUTE
    dated_bars = bars.withColumn("session_date", clock.date_of())
    day_counts = count_rows_per_day(bars)
    if not day_counts.has_hot_key:
        dated_bars = dated_bars.repartition(*day_keys)
    preceding_window = (
        Window.partitionBy(*day_keys)
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    minute_index = floor(
        (clock.second_of_day() - clock.seconds(SESSION_OPEN)) / clock.MINUTE
    )
    return (
        dated_bars.groupBy(*day_keys, "ts")
        .agg(expr("count(*) AS copies"), expr(f"bool_or({HAS_ALL_PRICES}) AS priced"))
        .withColumn("inside", clock.is_time_between("ts", SESSION_OPEN, SESSION_CLOSE))
        .withColumn("minute", when(expr("inside AND priced"), minute_index))
        .withColumn("minute_before", F.max("minute").over(preceding_window))
        .groupBy(*day_keys)
        .agg(
            expr("count(*) AS n_bars"),
            expr("sum(copies - 1) AS n_repeats"),
            expr("count_if(NOT priced) AS n_incomplete"),
            expr("count_if(NOT inside) AS n_outside"),
            expr(f"{session_minutes} - count(minute) AS n_missing"),
            greatest(
                expr("max(minute - coalesce(minute_before, -1) - 1)"),
                expr(f"{session_minutes} - coalesce(max(minute), -1) - 1"),
            ).alias("longest_gap"),
        )
    )


def reconcile(history: DataFrame, live: DataFrame) -> DataFrame:
    """Compare historical and live closes from each instrument's first live bar to its last historical bar."""
    history = history.filter("close IS NOT NULL").selectExpr(
        INSTRUMENT, "ts", "close AS history_close"
    )
    live = checkpoint(live.selectExpr(INSTRUMENT, "ts", "close AS live_close"))
    overlaps = (
        live.groupBy(INSTRUMENT)
        .agg(F.min("ts").alias("first_live"))
        .join(
            history.groupBy(INSTRUMENT).agg(F.max("ts").alias("last_history")),
            INSTRUMENT,
        )
    )
    return (
        lookup_join(
            history.unionByName(live, allowMissingColumns=True),
            overlaps,
            INSTRUMENT,
            "inner",
        )
        .filter("ts BETWEEN first_live AND last_history")
        .groupBy(INSTRUMENT, "ts")
        .agg(
            expr("max(history_close) AS history_close"),
            expr("max(live_close) AS live_close"),
        )
        .groupBy(INSTRUMENT)
        .agg(
            expr("count(history_close, live_close) AS n_both"),
            expr("count_if(live_close IS NULL) AS n_history_only"),
            expr("count_if(history_close IS NULL) AS n_live_only"),
            expr("max(abs(history_close - live_close)) AS max_close_gap"),
            expr("avg(abs(history_close - live_close)) AS mean_close_gap"),
        )
    )


def delay_percentiles(ticks: DataFrame, window_minutes: int = 15) -> DataFrame:
    """Compute exchange-to-arrival latency percentiles in seconds per tumbling window.

    Only deduplicated ticks received on the same date as their exchange timestamp are included.
    """
    delays = (
        ticks.filter(
            clock.date_of("exchange_timestamp") == clock.date_of("received_at")
        )
        .dropDuplicates(["seq"])
        .select(
            clock.floor_time("received_at", window_minutes * clock.MINUTE).alias(
                "window_start"
            ),
            expr(
                "double(CAST(received_at - exchange_timestamp AS decimal(18, 6))) AS delay"
            ),
        )
    )
    window_stats = delays.groupBy("window_start").agg(
        expr("count(*) AS n_ticks"),
        percentile_approx("delay", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY).alias("p"),
        expr("max(delay) AS max_delay"),
    )
    return window_stats.selectExpr(
        "window_start",
        "n_ticks",
        "p[0] AS p50",
        "p[1] AS p95",
        "p[2] AS p99",
        "max_delay",
    )


def active_instruments(ticks: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Return the tick count and approximate distinct instrument count per tumbling window and per day.

    One HyperLogLog sketch is built per window; the daily estimate is the union of that day's sketches.
    """
    window_seconds = window_minutes * clock.MINUTE
    window_stats = ticks.groupBy(
        clock.time_bucket_index("received_at", window_seconds).alias("number")
    ).agg(
        expr("count(*) AS n_rows"),
        hll_sketch_agg(INSTRUMENT, _SKETCH_BITS).alias("sketch"),
    )
    window_start = clock.from_epoch_seconds(col("number") * window_seconds)
    grains = create_map(
        lit(f"{window_minutes}min"),
        window_start,
        lit("day"),
        clock.floor_time(window_start, clock.DAY),
    )
    return (
        window_stats.select(
            explode(grains).alias("grain", "window_start"), "n_rows", "sketch"
        )
        .groupBy("grain", "window_start")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_instruments"),
        )
    )
