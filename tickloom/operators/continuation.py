"""Compute indicators incrementally for new bars without reprocessing the history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickloom.functions.columns import Key, names
from tickloom.operators.bars import INSTRUMENT, get_latest_rows
from tickloom.operators.joins import lookup_join
from tickloom.operators.recurrences import OWN, STATE, null_state
from tickloom.operators.series import Indicator, Series, required_columns
from tickloom.sources.schemas import require_columns


class IncrementalIndicators:
    """Computes indicators batch by batch, with the same result as a full recomputation.

    The carry state passed between batches holds each series' last few bars and the recurrence state after
    them. It does not grow with history, and is only valid for the indicators that produced it.
    """

    def __init__(self, indicators: Sequence[Indicator], key: Key = INSTRUMENT):
        if any(indicator.needs for indicator in indicators):
            raise ValueError(
                "an indicator built on another one must be continued in two steps"
            )
        self.indicators = indicators
        self.key = names(key)
        self.reads = required_columns(indicators)
        self._bar_columns = [*self.key, "ts", *self.reads]

    def extend(
        self, bars: DataFrame, carry_state: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the indicator rows for the new bars and the next carry state.

        Bars at or before their series' latest timestamp in the carry state are ignored.
        """
        require_columns(bars, self._bar_columns)
        input_df = bars.select(*self._bar_columns)
        if carry_state is not None:
            watermarks = (
                carry_state.groupBy(*self.key)
                .agg({"ts": "max"})
                .toDF(*self.key, "_end")
            )
            new_bars = lookup_join(input_df, watermarks, self.key).filter(
                "_end IS NULL OR ts > _end"
            )
            input_df = new_bars.selectExpr(
                *self._bar_columns, f"true AS {OWN}"
            ).unionByName(
                carry_state.selectExpr("*", f"false AS {OWN}"), allowMissingColumns=True
            )
        series = (
            Series.of(input_df, self.key)
            .compute(*self.indicators, keep=self.reads)
            .checkpoint()
        )

        state_rows = series.frame.select(*self._bar_columns, STATE)
        state_rows = (
            state_rows if carry_state is None else state_rows.unionByName(carry_state)
        )
        max_lookback = max(1, *(indicator.lookback for indicator in self.indicators))
        return series.rows.drop(*self.reads), get_latest_rows(
            state_rows, max_lookback, self.key
        )

    def carry_schema(self, bars: DataFrame) -> StructType:
        return bars.select(*self._bar_columns, null_state().alias(STATE)).schema

    def output_schema(self, bars: DataFrame) -> StructType:
        schema_only_series = Series(bars, self.key, has_repeats=False)
        return schema_only_series.compute(*self.indicators, keep=()).rows.schema
