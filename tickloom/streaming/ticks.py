"""Streaming jobs that maintain live tables from the tick stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickloom.functions import clock
from tickloom.functions.prices import floor_to_tick, strike_from_atm
from tickloom.operators import ticks
from tickloom.operators.bars import INSTRUMENT
from tickloom.operators.changes import find_changes
from tickloom.operators.joins import lookup_join
from tickloom.operators.strikes import with_trading_step
from tickloom.sources.scratch import cached, materialize_with_stats
from tickloom.sources.store import Store
from tickloom.streaming.current import UpsertAggregationJob
from tickloom.streaming.job import ForeachBatchJob

_MERGEABLE_BAR_SCHEMA = """
    instrument_token bigint, ts timestamp_ntz, tradingsymbol string, open double, high double,
    low double, close double, volume bigint, first_seq bigint, last_seq bigint"""


class LiveBars(ForeachBatchJob):
    """Maintains ``live_bars``, including in-progress bars, and counts invalid ticks in ``live_dropped_ticks``.

    The table itself is the state, so there is no watermark: a late tick always updates its bar. Each micro-batch
    writes only partial aggregates, which are merged on read and compacted per hourly partition as they accumulate.
    """

    name, source = "live_bars", "ticks"

    def __init__(self, store: Store, instruments: DataFrame):
        super().__init__(store)
        self.instruments = instruments
        self.bars = store.table(self.name, "hour")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        def with_hour(bars: DataFrame) -> DataFrame:
            return bars.withColumn(
                "hour", expr("replace(left(string(ts), 13), ' ', 'T')")
            )

        with cached(
            ticks.aggregate_ticks_by_minute(batch, self.instruments)
        ) as minute_aggs:
            self.bars.accumulate(
                with_hour(ticks.to_mergeable_bars(minute_aggs)),
                lambda df: with_hour(ticks.merge_bars(df)),
            )
            self.append(
                "live_dropped_ticks", ticks.dropped_ticks(minute_aggs), batch_id
            )

    def result(self) -> DataFrame:
        return ticks.finalize_bars(
            ticks.merge_bars(self.bars.read(_MERGEABLE_BAR_SCHEMA))
        )


class LastPrices(UpsertAggregationJob):
    """Upserts ``last_prices``. Only a tick with a higher ``seq`` overwrites a price, regardless of batch order."""

    name, source, key = "last_prices", "ticks", (INSTRUMENT,)
    schema = "instrument_token bigint, tradingsymbol string, ltp double, seq bigint, exchange_timestamp timestamp_ntz"

    def __init__(self, store: Store, instruments: DataFrame):
        super().__init__(store)
        self.instruments = instruments

    def transform(self, stream: DataFrame) -> DataFrame:
        return ticks.last_prices(stream, self.instruments)


class AtmChanges(ForeachBatchJob):
    """Appends to ``atm_changes`` whenever a subscribed symbol's at-the-money strike changes.

    Batches must arrive in ``seq`` order. If that is not guaranteed, wrap the job in ``ReorderedJob``.
    """

    name, source = "atm_changes", "ticks"
    schema = "symbol string, seq bigint, received_at timestamp_ntz, atm_strike double, previous_strike double"
    carry_schema = (
        "symbol string, last_value double, n_changes bigint, last_order bigint"
    )

    def __init__(self, store: Store, subscriptions: DataFrame, contracts: DataFrame):
        super().__init__(store)
        strike_steps = with_trading_step(subscriptions, contracts).filter(
            "step IS NOT NULL"
        )
        self.watched = materialize_with_stats(
            strike_steps.select(INSTRUMENT, "symbol", "step")
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter("last_price > 0").select(
            INSTRUMENT, "seq", "received_at", "last_price"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        strikes = lookup_join(batch, self.watched, INSTRUMENT, "inner").select(
            "symbol",
            "seq",
            "received_at",
            strike_from_atm(floor_to_tick("last_price"), "step").alias("atm_strike"),
        )
        state = self.load_carry(self.carry_schema, batch_id)
        time_bucket = clock.time_bucket_index("received_at", clock.MINUTE)
        changes, state = find_changes(
            strikes, state, "symbol", "seq", "atm_strike", time_bucket
        )
        self.append(
            self.name,
            changes.withColumnRenamed("previous", "previous_strike"),
            batch_id,
        )
        self.save_carry(state, batch_id)

    def result(self) -> DataFrame:
        return self.store.table(self.name).read(self.schema)
