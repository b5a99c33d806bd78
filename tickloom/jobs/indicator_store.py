"""A wide table of indicators, updated incrementally by date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tickloom.functions.clock import date_of
from tickloom.operators import indicators as ta
from tickloom.operators.bars import complete
from tickloom.operators.continuation import IncrementalIndicators
from tickloom.operators.series import Indicator
from tickloom.sources.store import Store, Table


def standard_indicators() -> list[Indicator]:
    return [
        ta.ema(),
        ta.bollinger(),
        ta.rsi(),
        ta.atr(),
        ta.macd(),
        ta.supertrend(),
        ta.heikin_ashi(),
    ]


def refresh_indicators(
    bars: DataFrame, store: Store, indicators: Sequence[Indicator] | None = None
) -> Table:
    """Compute indicators for the bars' dates, write them to ``indicators`` and return that table.

    Each run saves per-instrument state to ``indicator_carry``, in the partition for its last date.
    A run resumes from the latest state before its first date and reads no earlier bars. It never resumes
    from its own state, so a rerun, even after an interruption or with more bars, just overwrites its dates.
    Partitions are overwritten in full, so a run is rejected if it omits a bar already stored for those dates.
    """
    incremental = IncrementalIndicators(indicators or standard_indicators())
    table = store.table("indicators", "session_date")
    state_table = store.table("indicator_carry", "session_date")
    bars = complete(bars)
    first_date, last_date = bars.agg(
        *(date_of(agg_fn("ts")).cast("string") for agg_fn in (F.min, F.max))
    ).first()

    state = None
    if first_date:
        state_date = max(
            (day for day in state_table.partitions() if day < first_date), default=""
        )
        if missing_dates := [
            day
            for day in table.partitions()
            if state_date < day < first_date or day > last_date
        ]:
            raise ValueError(
                f"bars from {first_date} to {last_date} cannot be added without those of {', '.join(missing_dates)}"
            )
        if any(day >= first_date for day in table.partitions()):
            join_keys = [*incremental.key, "ts"]
            if (
                not table.read()
                .filter(f"session_date >= '{first_date}'")
                .join(bars, join_keys, "left_anti")
                .isEmpty()
            ):
                raise ValueError(
                    f"bars from {first_date} to {last_date} must include those already stored for these dates"
                )
        state = (
            state_table.read_partition(incremental.carry_schema(bars), state_date)
            if state_date
            else None
        )

    indicator_rows, state = incremental.extend(bars, state)
    table.replace_partitions(indicator_rows.withColumn("session_date", date_of()))
    state_table.replace_partitions(
        state.withColumn("session_date", lit(last_date).cast("date"))
    )
    return table
