"""Change data capture (CDC) for orders, based on the stream of order-book polls."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    expr,
    inline,
    lower,
    struct,
    timestamp_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickloom.functions import clock
from tickloom.sources.store import Store
from tickloom.streaming.job import MAIN_QUERY, Stage, StreamJob

# Polls are deduplicated in chunks of this many row IDs, spreading a heavily polled order across tasks to avoid skew.
_DEDUP_CHUNK_SIZE = 1 << 16

# Each Python call costs milliseconds, so orders are hashed into this many buckets. Must not change across restarts.
_NUM_STATE_BUCKETS = 2_048

_POLL_COLUMNS = ["row_id", "polled", "user_id", "status", "fillshares"]
_CHANGE_SCHEMA = """
    row_id bigint, polled bigint, user_id string, status string, fillshares string, nstordno string, change_no int,
    previous_status string"""

# A bucket's state holds one array per field, with one element per order.
_ORDER_STATE_FIELDS = {
    "nstordno": "string",
    "row_id": "bigint",
    "status": "string",
    "fillshares": "string",
    "change_no": "int",
    "last_day": "bigint",
    "expires": "bigint",
}
_BUCKET_STATE_SCHEMA = ", ".join(
    f"{name} array<{dtype}>" for name, dtype in _ORDER_STATE_FIELDS.items()
)
_INITIAL_ORDER_STATE = (None, None, None, 0, 0, 0)


def _hash_bucket(*key: str) -> Column:
    return expr(f"pmod(xxhash64({', '.join(key)}), {_NUM_STATE_BUCKETS})")


def _deduplicate_consecutive_polls(polls: pa.Table) -> pa.Table:
    """Drop polls that repeat an order's previous status and filled quantity within the same chunk and day."""
    polls = polls.sort_by([("nstordno", "ascending"), ("row_id", "ascending")])
    dedup_keys = zip(
        *(
            polls[name].to_pylist()
            for name in ("nstordno", "stretch", "status", "fillshares", "day")
        )
    )
    return polls.filter(
        [previous != current for previous, current in pairwise([None, *dedup_keys])]
    )


def _detect_order_changes(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState, idle_days: int | None
) -> Iterator[pd.DataFrame]:
    """Update one bucket's order state from a micro-batch of polls and yield the detected changes."""
    previous_orders = (
        {row[0]: row[1:] for row in zip(*state.get)} if state.exists else {}
    )
    orders, changes, watermark = (
        dict(previous_orders),
        [],
        state.getCurrentWatermarkMs() if idle_days else 0,
    )
    frames, input_columns = () if state.hasTimedOut else frames, (
        *_POLL_COLUMNS,
        "nstordno",
        "day",
    )
    polls = (
        poll
        for frame in frames
        for poll in zip(*(frame[name].tolist() for name in input_columns))
    )
    for *poll, order_id, day in sorted(polls, key=lambda poll: poll[0]):
        last_row_id, status, filled, change_no, last_day, _ = orders.get(
            order_id, _INITIAL_ORDER_STATE
        )
        # Eviction only happens between batches. Expiring orders here too makes the result independent of batch size.
        if idle_days and day > last_day + idle_days:
            status, change_no = None, 0
        if not change_no or poll[0] > last_row_id and poll[3:] != [status, filled]:
            changes.append((*poll, order_id, change_no := change_no + 1, status))
            last_row_id, _, _, status, filled = poll
        last_day = max(last_day, day)
        orders[order_id] = (
            last_row_id,
            status,
            filled,
            change_no,
            last_day,
            max((last_day + 1) * clock.DAY * 1000, watermark),
        )
    orders = {
        order_id: order_state
        for order_id, order_state in orders.items()
        if order_state[-1] >= watermark
    }
    if not orders:
        state.remove()
    elif orders != previous_orders:
        state.update((list(orders), *map(list, zip(*orders.values()))))
    if orders and idle_days:
        state.setTimeoutTimestamp(
            min(order_state[-1] for order_state in orders.values())
        )
    if changes:
        yield pd.DataFrame(
            changes,
            columns=[*_POLL_COLUMNS, "nstordno", "change_no", "previous_status"],
        )


class OrderChanges(StreamJob):
    """Appends to ``order_changes`` when an order first appears and when its status or filled quantity changes.

    Spark's state store holds each order's latest change, with many orders per bucket. A batch reads the buckets of the
    polled orders and rewrites those in which an order changed or was last seen on an earlier day. The output table is
    never read. Batches must arrive in ``row_id`` order.

    ``idle_days`` sets a state TTL. An order that is not polled for that many consecutive days is evicted and treated
    as new if its order number reappears. Polls that arrive that many days late are dropped.
    """

    name, source = "order_changes", "order_book"
    schema = """
        nstordno string, change_no int, row_id bigint, polled_at timestamp_ntz, user_id string, status string,
        previous_status string, fillshares string"""

    def __init__(self, store: Store, idle_days: int | None = None):
        if idle_days is not None and idle_days < 1:
            raise ValueError("an order must be remembered for at least one idle day")
        super().__init__(store)
        self.idle_days = idle_days

    def stages(self, stream: DataFrame, is_last: bool) -> Iterator[Stage]:
        polls = stream.withColumns(
            {"polled": clock.epoch_micros("polled_at"), "status": lower("status")}
        )
        polls = polls.select(
            "nstordno",
            *_POLL_COLUMNS,
            clock.time_bucket_index("polled_at", clock.DAY).alias("day"),
        ).fillna(0, "day")
        polls = polls.withColumn("stretch", expr(f"row_id DIV {_DEDUP_CHUNK_SIZE}"))
        polls = polls.withColumn("group", _hash_bucket("nstordno", "stretch"))
        deduplicated = (
            polls.groupBy("group")
            .applyInArrow(_deduplicate_consecutive_polls, polls.schema)
            .drop("stretch")
        )
        timeout = (
            GroupStateTimeout.EventTimeTimeout
            if self.idle_days
            else GroupStateTimeout.NoTimeout
        )
        if self.idle_days:
            with_event_time = deduplicated.withColumn(
                "_time", timestamp_micros("polled")
            )
            deduplicated = with_event_time.withWatermark(
                "_time", f"{self.idle_days} days"
            )
        detect_changes = partial(_detect_order_changes, idle_days=self.idle_days)
        buckets = deduplicated.withColumn("group", _hash_bucket("nstordno")).groupBy(
            "group"
        )
        changes = buckets.applyInPandasWithState(
            detect_changes, _CHANGE_SCHEMA, _BUCKET_STATE_SCHEMA, "append", timeout
        )
        polled_at = clock.from_epoch_micros("polled")
        output_df = changes.withColumns(
            {"polled_at": polled_at, "session_date": clock.date_of(polled_at)}
        )
        yield [self.to_log(output_df.drop("polled"), self.name)]

    def state(self, label: str = MAIN_QUERY) -> DataFrame | None:
        """Return the bucketed state exploded to one ``key`` and ``value`` row per tracked order."""
        if (buckets := super().state(label)) is None:
            return None
        orders = buckets.select("value.groupState.*").select(
            inline(arrays_zip(*_ORDER_STATE_FIELDS))
        )
        key_field, *value_fields = _ORDER_STATE_FIELDS
        value = struct(struct(*value_fields).alias("groupState"))
        return orders.select(struct(key_field).alias("key"), value.alias("value"))

    def result(self) -> DataFrame:
        return self.store.table(self.name).read(self.schema)
