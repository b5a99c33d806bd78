"""Compute indicators over each instrument's bars in time order, for histories of any length.

Any number of indicators share one shuffle, one sort and at most one Arrow pass. A series too long for
one task is first split into ``blocks``.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, isnotnull, lag, lit

from tickloom.functions.clock import from_epoch_seconds
from tickloom.functions.columns import Key, alias_columns, names
from tickloom.operators.bars import INSTRUMENT
from tickloom.operators.blocks import (
    BLOCK,
    DAY_SPAN,
    split_into_blocks,
    fold_until_converged,
    with_day_spans,
)
from tickloom.operators.recurrences import OWN, STATE, Recurrence, fold, null_state
from tickloom.operators.skew import Census, repartition_by_size
from tickloom.sources.schemas import require_columns
from tickloom.sources.scratch import checkpoint


@dataclass(frozen=True)
class Indicator:
    """Columns derived from the input columns in ``reads``, in three optional steps.

    Each function in ``windows`` maps the series' window spec to new columns and may use the previous one's columns;
    together they look back ``lookback`` bars. The ``recurrences`` are evaluated next, then the ``outputs``.
    ``needs`` lists the indicators whose outputs this one depends on; they are computed in a separate pass.
    """

    reads: tuple[str, ...]
    outputs: Mapping[str, Column | str]
    windows: tuple[Callable[[WindowSpec], dict[str, Column]], ...] = ()
    lookback: int = 0
    recurrences: tuple[Recurrence, ...] = ()
    needs: tuple["Indicator", ...] = ()


def required_columns(indicators: Sequence[Indicator]) -> list[str]:
    return list(
        dict.fromkeys(name for indicator in indicators for name in indicator.reads)
    )


def _collect_recurrences(indicators: Sequence[Indicator]) -> list[Recurrence]:
    """Return the indicators' recurrences in order, deduplicated by output name."""
    return list(
        {
            recurrence.output: recurrence
            for indicator in indicators
            for recurrence in indicator.recurrences
        }.values()
    )


def _collect_outputs(indicators: Sequence[Indicator]) -> dict[str, Column | str]:
    name_counts = Counter(
        name for indicator in indicators for name in indicator.outputs
    )
    if duplicates := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(
            f"several indicators write {', '.join(duplicates)}; give them a name or prefix"
        )
    return {
        name: value
        for indicator in indicators
        for name, value in indicator.outputs.items()
    }


@dataclass(frozen=True)
class Series:
    """Bars with a ``ts`` column, one time series per key. Rows are deduplicated on the key and ``ts``."""

    frame: DataFrame
    key: list[str]
    has_repeats: bool
    # Approximate number of bars, or 0 if they were not counted.
    n_rows: int = 0

    @classmethod
    def of(
        cls,
        bars: DataFrame,
        key: Key = INSTRUMENT,
        has_repeats: bool = True,
        census: Census | None = None,
    ) -> "Series":
        """Build a series, adding day spans for hot keys.

        Counts the bars per key unless a ``census`` of these bars or a superset of them is given.
        """
        key = names(key)
        require_columns(bars, [*key, "ts"])
        census = census or Census.of(bars, *key)
        frame = with_day_spans(bars, key) if census.has_hot_key else bars
        return cls(frame, key, has_repeats, census.total)

    @property
    def is_split(self) -> bool:
        return DAY_SPAN in self.frame.columns

    @property
    def rows(self) -> DataFrame:
        """The deduplicated bars, without internal columns."""
        df = self.frame.drop(DAY_SPAN, OWN, STATE)
        return df.dropDuplicates([*self.key, "ts"]) if self.has_repeats else df

    def checkpoint(self) -> "Series":
        """Materialize the series so it can be reused without recomputation."""
        return replace(self, frame=checkpoint(self.frame))

    def compute(
        self, *indicators: Indicator, keep: Sequence[str] | None = None
    ) -> "Series":
        """Return a series with the key, ``ts``, the columns in ``keep`` (default: all) and the indicators' outputs."""
        if keep is None:
            keep = self.rows.drop(*self.key, "ts").columns
        dependencies = [
            dependency for indicator in indicators for dependency in indicator.needs
        ]
        source = self.compute(*dependencies) if dependencies else self
        return replace(
            self, frame=source._evaluate(indicators, keep), has_repeats=False
        )

    def _evaluate(
        self, indicators: Sequence[Indicator], keep: Sequence[str]
    ) -> DataFrame:
        outputs = _collect_outputs(indicators)
        input_cols = required_columns(indicators)
        require_columns(self.frame, input_cols)
        selected_cols = {
            name.lower(): name for name in (*self.key, "ts", *keep, *input_cols)
        }
        span_cols = [DAY_SPAN] if self.is_split else []
        state_cols = [OWN, STATE] if OWN in self.frame.columns else []
        df = self.frame.select(*selected_cols.values(), *span_cols, *state_cols)
        df = (
            self._run_in_blocks(df, indicators)
            if self.is_split
            else self._run(df, self.key, indicators)
        )
        passthrough_cols = [
            name for name in (*keep, *span_cols, STATE) if name not in outputs
        ]
        return df.select(*self.key, "ts", *passthrough_cols, *alias_columns(outputs))

    def _run(
        self,
        df: DataFrame,
        groups: list[str],
        indicators: Sequence[Indicator],
        last_step: Callable = fold,
    ) -> DataFrame:
        """Evaluate windows and recurrences over groups of bounded size, returning only each group's own rows."""
        # Unsplit series are shuffled only if the windows or the row count require it. Blocks are always
        # repartitioned, so that they are distributed even if the data is already partitioned by series.
        df = repartition_by_size(
            df.repartition(*groups) if BLOCK in groups else df, self.n_rows, *groups
        )
        window = Window.partitionBy(*groups).orderBy("ts")
        if self.has_repeats:
            df = (
                df.withColumn("_before", lag("ts").over(window))
                .filter("NOT ts <=> _before")
                .drop("_before")
            )
        for stages in zip_longest(*(indicator.windows for indicator in indicators)):
            df = df.withColumns(
                {
                    k: v
                    for stage in filter(None, stages)
                    for k, v in stage(window).items()
                }
            )
        defaults = {OWN: lit(True), STATE: null_state()}
        df = df.withColumns(
            {name: value for name, value in defaults.items() if name not in df.columns}
        )
        recurrences = _collect_recurrences(indicators)
        return last_step(df, groups, recurrences) if recurrences else df.filter(OWN)

    def _run_in_blocks(
        self, df: DataFrame, indicators: Sequence[Indicator]
    ) -> DataFrame:
        recurrences = _collect_recurrences(indicators)
        lookback = max((indicator.lookback for indicator in indicators), default=0)
        blocks = split_into_blocks(
            df,
            lookback,
            warm_up=max((recurrence.memory for recurrence in recurrences), default=0),
        )
        run = partial(self._run, groups=[*self.key, BLOCK], indicators=indicators)
        if not recurrences:
            return run(blocks)
        # Only split series have block boundaries, so only their results are materialized for validation.
        is_split = isnotnull(DAY_SPAN)
        unsplit_results = self._run(blocks.filter(~is_split), self.key, indicators)
        return fold_until_converged(
            blocks.filter(is_split), self.key, recurrences, run
        ).unionByName(unsplit_results)


def with_indicators(
    bars: DataFrame,
    *indicators: Indicator,
    key: Key = INSTRUMENT,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per distinct bar with the indicators' outputs, computing all series in one job."""
    return Series.of(bars, key).compute(*indicators, keep=keep).rows


def with_lookahead_indicators(
    bars: DataFrame, *indicators: Indicator, key: Key = INSTRUMENT
) -> DataFrame:
    """Apply ``with_indicators`` in reverse time order to build labels: ``shift(5)`` gives the value five bars later."""
    reversed_ts = from_epoch_seconds(lit(0)) - (col("ts") - from_epoch_seconds(lit(0)))
    return with_indicators(
        bars.withColumn("ts", reversed_ts), *indicators, key=key
    ).withColumn("ts", reversed_ts)
