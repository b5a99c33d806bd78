"""Indicators computed incrementally over a stream of finalised minute bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.operators import indicators as ta
from tickloom.operators.bars import complete
from tickloom.operators.continuation import IncrementalIndicators
from tickloom.operators.series import Indicator
from tickloom.sources.schemas import SCHEMAS
from tickloom.sources.store import Store
from tickloom.streaming.job import ForeachBatchJob


class LiveIndicators(ForeachBatchJob):
    """Appends one row per complete bar to ``live_indicators``.

    Reuses the batch indicator definitions, carrying over a few bars per instrument as state. Batches must
    arrive in ``ts`` order; rows within a batch may be unordered, and duplicates may arrive at any time.
    """

    name, source = "live_indicators", "minute_bars"

    def __init__(self, store: Store, indicators: Sequence[Indicator] | None = None):
        super().__init__(store)
        self.continuation = IncrementalIndicators(
            indicators or [ta.ema(), ta.rsi(), ta.atr(), ta.supertrend()]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return complete(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        carryover = self.load_carry(self.continuation.carry_schema(batch), batch_id)
        rows, carryover = self.continuation.extend(batch, carryover)
        self.append(self.name, rows, batch_id)
        self.save_carry(carryover, batch_id)

    def result(self) -> DataFrame:
        empty_bars = self.store.spark.createDataFrame([], SCHEMAS[self.source])
        return self.store.table(self.name).read(
            self.continuation.output_schema(empty_bars)
        )
