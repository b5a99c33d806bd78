"""Jobs that process candles pulled from the data vendor."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickloom.operators import candles
from tickloom.sources.schemas import check_schema
from tickloom.sources.scratch import cached
from tickloom.sources.store import Store

# Minute candles are partitioned by day. Daily candles are few, so they are partitioned by year.
_PERIOD_START = "IF(resolution = 'day', trunc(date(ts), 'year'), date(ts))"


def ingest_candles(pulls: DataFrame, store: Store) -> DataFrame:
    """Upsert a batch of raw, string-typed candles into ``candles`` and return that table.

    The latest pull of each candle is kept regardless of its batch, so batches may arrive out of order or
    be replayed. Invalid rows go to ``quarantined_candles`` with the reason in ``problem``.
    """
    with cached(
        candles.validate_candles(check_schema(pulls, "raw_candles"))
    ) as validated:
        store.table("quarantined_candles", "problem").upsert(
            candles.rejected_candles(validated), key=["row_id"]
        )
        accepted = candles.accepted_candles(validated).withColumn(
            "period_start", expr(_PERIOD_START)
        )
        table = store.table("candles", "period_start").upsert(
            accepted, key=candles.CANDLE_KEY, newest_by="row_id"
        )
    return table.read().drop("period_start")


def write_calendar(pulls: DataFrame, store: Store, run_date: date) -> DataFrame:
    """Overwrite and return ``trading_calendar``."""
    return (
        store.table("trading_calendar")
        .replace(candles.trading_calendar(pulls, run_date))
        .read()
    )
