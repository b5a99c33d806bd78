"""Finalised minute bars, each written once when no more on-time ticks can arrive for it."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, timestamp_seconds
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickloom.functions import clock
from tickloom.functions.columns import first_matching_label
from tickloom.operators import ticks
from tickloom.operators.bars import INSTRUMENT, PRICES
from tickloom.sources.schemas import SCHEMAS
from tickloom.sources.store import Store
from tickloom.streaming.job import Stage
from tickloom.streaming.windows import WindowLogJob


def _compute_minute_volumes(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Convert cumulative volume to per-minute volume for one instrument and date. A decrease counts as zero."""
    if state.hasTimedOut:
        state.remove()
        return
    bars = pd.concat(frames).sort_values("second")
    running_max = np.maximum.accumulate(
        [state.get[0] if state.exists else 0, *bars["volume"]]
    )
    state.update((running_max[-1].item(),))
    state.setTimeoutTimestamp(
        (bars["second"].iloc[0].item() // clock.DAY + 1) * clock.DAY * 1000
    )
    yield bars.assign(volume=np.diff(running_max))


class FinishedBars(WindowLogJob):
    """Appends each minute bar to ``finished_bars`` once the watermark passes it or the input ends.

    The output is suitable input for ``LiveIndicators``; as in historical bars, ``volume`` is per minute. Spark keeps
    open bars and each instrument's cumulative daily volume in state, and evicts both. Files may be read up to
    ``max_delay`` seconds out of order, which delays bars by as much. Ticks not in any bar are reported in ``dropped``.
    """

    name, source = "finished_bars", "ticks"
    width, overdue_reason = clock.MINUTE, "bar_finished"
    window_schema = "instrument_token bigint, open double, high double, low double, close double, volume bigint"

    def __init__(self, store: Store, instruments: DataFrame, max_delay: int = 0):
        super().__init__(store)
        self.instruments = instruments
        self.delay = 2 * ticks.MAX_TICK_DELAY + max_delay

    def summarise(self, stream: DataFrame) -> DataFrame:
        valid_ticks = stream.where(
            first_matching_label(
                {**ticks.tick_drop_conditions(), "late": ticks.is_late()}
            ).isNull()
        )
        # Bars use exchange timestamps, but only arrival times may advance the watermark. No on-time tick exceeds this bound.
        arrivals = stream.select(
            (clock.epoch_seconds("received_at") + ticks.MAX_TICK_DELAY).alias("second")
        )
        watermarked_ticks = self.watermarked(
            valid_ticks.withColumn("second", clock.epoch_seconds("exchange_timestamp")),
            arrivals,
        )
        totals = expr("coalesce(max(volume), 0) AS volume"), expr("count(*) AS n_rows")
        bars = self.in_windows(
            watermarked_ticks, [INSTRUMENT], *ticks.tick_price_aggregates(), *totals
        )
        return bars.join(self.instruments, INSTRUMENT, "left_semi")

    def count(self, batch: DataFrame) -> DataFrame:
        minute_aggregates = ticks.aggregate_ticks_by_minute(
            batch, self.instruments, timely_only=True
        )
        grouped = minute_aggregates.groupBy(
            clock.epoch_seconds("ts").alias("second"), "drop_reason"
        )
        return grouped.agg(F.sum("n_ticks").alias("n_rows"))

    def stages(self, stream: DataFrame, is_last: bool) -> Iterator[Stage]:
        yield from super().stages(stream, is_last)
        cumulative_bars = (
            self.follow_windows()
            .drop("n_rows")
            .withColumn("_time", timestamp_seconds("second"))
        )
        sessions = cumulative_bars.withWatermark("_time", "0 seconds").groupBy(
            INSTRUMENT, "session_date"
        )
        bars = sessions.applyInPandasWithState(
            _compute_minute_volumes,
            cumulative_bars.schema,
            "day_volume bigint",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        bar_start = clock.from_epoch_seconds("second").alias("ts")
        yield [
            self.to_log(
                bars.select(INSTRUMENT, bar_start, *PRICES, "volume", "session_date"),
                self.name,
                "volumes",
            )
        ]

    def result(self) -> DataFrame:
        return self.store.table(self.name).read(SCHEMAS["minute_bars"])
