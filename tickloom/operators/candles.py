"""Parse, validate, resample and gap-fill the data vendor's raw candles, and derive the trading calendar."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    expr,
    greatest,
    inline,
    isnull,
    lead,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    trim,
    unix_date,
    when,
)

from tickloom.functions import clock, text
from tickloom.functions.columns import first_matching_label, null_safe_isin
from tickloom.market import EXPIRY_REFERENCE_SYMBOL
from tickloom.operators.bars import PRICES, price_aggregates, volume_aggregate
from tickloom.operators.joins import lookup_join
from tickloom.sources.scratch import checkpoint

SERIES_KEY = ("exchange", "symbol")
CANDLE_KEY = (*SERIES_KEY, "resolution", "ts")
_SERIES_DAY = (*SERIES_KEY, "session_date")
_NUMERIC_COLUMNS = (*PRICES, "volume")


def validate_candles(raw_candles: DataFrame) -> DataFrame:
    """Add the parsed ``ts`` and ``numbers`` columns, and ``problem``, the rejection reason for invalid rows."""
    resolution = col("resolution")
    # Minute timestamps end in a fractional-second suffix, as in "2024-03-22 09:15:00.0".
    minute_ts = text.iso_timestamp(expr("left(date_time, length(date_time) - 2)"))
    day_ts = text.iso_date("date_time").cast("timestamp_ntz")
    parsed = struct(
        when(resolution == "minute", minute_ts)
        .when(resolution == "day", day_ts)
        .alias("ts"),
        struct(
            *(text.decimal_number(trim(name)).alias(name) for name in _NUMERIC_COLUMNS)
        ).alias("numbers"),
    )
    rejection_reason = first_matching_label(
        {
            "no_series": expr("exchange IS NULL OR symbol IS NULL"),
            "bad_resolution": ~null_safe_isin(resolution, ["minute", "day"]),
            "bad_time": isnull("ts"),
            "bad_price": expr(
                " OR ".join(f"numbers.{price} IS NULL" for price in PRICES)
            ),
        }
    )
    # The generator blocks predicate pushdown, so each string is parsed only once.
    return raw_candles.select("*", inline(array(parsed))).withColumn(
        "problem", rejection_reason
    )


def get_latest_candles(candles: DataFrame) -> DataFrame:
    """Deduplicate candles, keeping the most recently fetched version (highest ``row_id``) of each."""
    latest_values = (
        expr(f"max_by({name}, row_id) AS {name}")
        for name in (*_NUMERIC_COLUMNS, "row_id")
    )
    return candles.groupBy(*CANDLE_KEY).agg(*latest_values)


def accepted_candles(validated: DataFrame) -> DataFrame:
    """Return the latest valid version of each candle, excluding minute candles outside their exchange's session."""
    in_session = (col("resolution") == "day") | clock.in_session("ts", "exchange")
    valid_candles = validated.filter(isnull("problem") & in_session)
    return get_latest_candles(valid_candles.select(*CANDLE_KEY, "numbers.*", "row_id"))


def rejected_candles(validated: DataFrame) -> DataFrame:
    """Return the invalid rows in their raw form, with the rejection reason in ``problem``."""
    return validated.filter("problem IS NOT NULL").drop("ts", "numbers")


def trading_calendar(
    raw_candles: DataFrame, run_date: date, symbol: str = EXPIRY_REFERENCE_SYMBOL
) -> DataFrame:
    """Return the dates before ``run_date`` on which the given NSE stock has a daily candle, plus ``run_date`` itself.

    The distinct dates are collected into a single row, whose size is bounded by the number of calendar days.
    """
    daily_candles = raw_candles.filter(
        (col("symbol") == symbol) & expr("exchange = 'NSE' AND resolution = 'day'")
    )
    candle_date = text.iso_date("date_time")
    today = lit(run_date)
    dates = daily_candles.filter(candle_date < today).agg(
        array_append(sort_array(collect_set(candle_date)), today).alias("dates")
    )
    return dates.select(posexplode("dates")).selectExpr(
        "col AS session_date", "pos + 1 AS session_no"
    )


def _with_day_boundary_rows(bins: DataFrame, bin_seconds: int) -> DataFrame:
    """Add boundary rows so that each day can be forward-filled independently.

    Each day's last bin is replicated into every following day up to and including the next one with data.
    A sentinel row with null prices marks the end of the series.
    """
    next_day = lead("session_date").over(
        Window.partitionBy(*SERIES_KEY).orderBy("session_date")
    )
    last_bins = bins.groupBy(*_SERIES_DAY).agg(
        *(max_by(name, "start").alias(name) for name in ("start", *PRICES))
    )
    last_bins = last_bins.withColumn("next_day", next_day)
    following_days_sql = "explode(sequence(session_date + 1, next_day)) AS session_date"
    seed_rows = last_bins.selectExpr(*SERIES_KEY, following_days_sql, "start", *PRICES)
    sentinel_rows = last_bins.filter("next_day IS NULL").selectExpr(
        *_SERIES_DAY, f"start + {bin_seconds} AS start"
    )
    return bins.unionByName(seed_rows, allowMissingColumns=True).unionByName(
        sentinel_rows, allowMissingColumns=True
    )


def fill_gaps(bars: DataFrame, minutes: int, calendar: DataFrame) -> DataFrame:
    """Forward-fill missing bars between each series' first and last bar, within session hours on trading days.

    A filled bar repeats the prices of the last available bar, even from an earlier day, with volume 0 and
    ``filled`` set to true. Only bars that appear in the output are generated, regardless of the gap length.
    """
    bin_seconds = minutes * clock.MINUTE
    time_cols = clock.date_of().alias("session_date"), clock.epoch_seconds("ts").alias(
        "start"
    )
    bins = _with_day_boundary_rows(
        checkpoint(bars.select(*SERIES_KEY, *time_cols, *_NUMERIC_COLUMNS)), bin_seconds
    )

    # Each row's prices are valid until the next row of the same day, clipped to session hours.
    midnight = unix_date("session_date").cast("bigint") * clock.DAY
    session_open, session_close = (
        midnight + offset for offset in clock.session_hours("exchange")
    )
    next_start = lead("start").over(Window.partitionBy(*_SERIES_DAY).orderBy("start"))
    return (
        lookup_join(bins, calendar, "session_date", "left_semi")
        .withColumn(
            "since",
            greatest(
                "start",
                session_open + pmod(col("start") - session_open, lit(bin_seconds)),
            ),
        )
        .withColumn("until", least(next_start, session_close))
        .filter("close IS NOT NULL AND since < until")
        .withColumn("slot", expr(f"explode(sequence(since, until - 1, {bin_seconds}))"))
        .withColumns(
            {"ts": clock.from_epoch_seconds("slot"), "filled": expr("slot > start")}
        )
        .selectExpr(
            *SERIES_KEY, "ts", *PRICES, "IF(filled, 0, volume) AS volume", "filled"
        )
    )


def resample_candles(candles: DataFrame, minutes: int = 5) -> DataFrame:
    """Resample ``accepted_candles`` to clock-aligned intervals. For offsets and other periods use ``bars.resample``."""
    if clock.DAY % (minutes * clock.MINUTE):
        raise ValueError(f"{minutes} minutes do not divide a day")
    by_interval = candles.groupBy(
        *SERIES_KEY, clock.floor_time("ts", minutes * clock.MINUTE).alias("start")
    )
    return by_interval.agg(*price_aggregates(), volume_aggregate()).withColumnRenamed(
        "start", "ts"
    )
