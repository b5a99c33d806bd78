"""Build slices, the partial OHLC aggregates of a minute that feed a live trader's state.

Ticks are pre-aggregated map-side, one chunk at a time, so a high-volume symbol shuffles a few rows per chunk instead
of every tick. (Spark does not allow a streaming aggregation before ``applyInPandasWithState``.)
Times are wall-clock seconds since 1970; ``clock`` is the arrival time of a slice's last tick.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.functions import clock
from tickloom.functions.prices import floor_to_tick
from tickloom.operators.bars import INSTRUMENT, PRICES
from tickloom.operators.groups import rebatch_as_tables

SCHEMA = """
    instrument_token bigint, kind string, due bigint, minute bigint, first_seq bigint, last_seq bigint,
    open double, high double, low double, close double, clock bigint"""

# Slice kinds: market prices, a completed Heikin-Ashi candle, or an end-of-input marker.
MARKET, CANDLE, END = "market", "candle", "end"

_KEY = [INSTRUMENT, "kind", "due", "minute"]
_AGGREGATES = {
    "first_seq": ("seq", "min"),
    "last_seq": ("seq", "max"),
    "open": ("price", "first"),
    "high": ("price", "max"),
    "low": ("price", "min"),
    "close": ("price", "last"),
    "clock": ("arrival", "max"),
}
# Limit the chunk size: sorting and grouping use a few hundred bytes per tick, and Python workers retain peak memory.
_TICKS_COMBINED_AT_ONCE = 50_000
_BEFORE_ALL_TICKS = -(2**63)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ticks in rebatch_as_tables(batches, _TICKS_COMBINED_AT_ONCE):
        groups = ticks.sort_by("seq").group_by(_KEY, use_threads=False)
        aggregated = groups.aggregate(list(_AGGREGATES.values())).select(
            [*_KEY, *map("_".join, _AGGREGATES.values())]
        )
        yield from aggregated.rename_columns([*_KEY, *_AGGREGATES]).to_batches()


def from_ticks(ticks: DataFrame, due: str) -> DataFrame:
    """Aggregate valid ticks by minute and due time. ``due`` is a SQL expression over ``minute`` and ``arrival``."""
    enriched = ticks.withColumns(
        {
            "minute": clock.time_bucket_index("exchange_timestamp", clock.MINUTE)
            * clock.MINUTE,
            "arrival": clock.epoch_seconds("received_at"),
            "price": floor_to_tick("last_price"),
        }
    )
    prices = enriched.selectExpr(
        INSTRUMENT,
        f"'{MARKET}' AS kind",
        f"{due} AS due",
        "minute",
        "seq",
        "price",
        "arrival",
    )
    return prices.mapInArrow(_combine, SCHEMA)


def from_bars(bars: DataFrame, kind: str, grace_seconds: int = 0) -> DataFrame:
    """Convert bars to slices that sort before all ticks and are due ``grace_seconds`` after their minute ends."""
    return bars.withColumn("minute", clock.epoch_seconds("ts")).selectExpr(
        INSTRUMENT,
        f"'{kind}' AS kind",
        f"minute + {clock.MINUTE + grace_seconds} AS due",
        "minute",
        *(f"{_BEFORE_ALL_TICKS}L AS {prefix}_seq" for prefix in ("first", "last")),
        *PRICES,
        "0L AS clock",
    )
