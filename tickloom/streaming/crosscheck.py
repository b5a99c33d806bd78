"""Reconcile the order broker's live prices with the ticks that drive the signals.

A stream-stream join would match each message to every tick in the preceding minute. Like any watermarked operator, it
would also load all of a batch's ticks into the state store before evicting any. Instead, each batch joins the messages
behind both feeds' watermarks and carries over only pending rows. These are kept in Parquet, so one feed can run far ahead.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from tickloom.functions.clock import time_bucket_index, epoch_seconds, add_seconds
from tickloom.operators import feed
from tickloom.operators.bars import INSTRUMENT
from tickloom.operators.joins import as_of_join, lookup_join
from tickloom.operators.masters import build_crosswalk
from tickloom.operators.skew import repartition_by_size
from tickloom.sources.scratch import materialize_with_stats, written
from tickloom.sources.store import Store
from tickloom.streaming.job import MAIN_QUERY, ForeachBatchJob, Stage

# Ticks older than this are too stale to compare with a message's price.
MAX_TICK_AGE_SECONDS = 60

_FEED_KINDS = ("message", "tick")

# Pending messages and ticks. Each feed also has a row with a null instrument that stores its watermark in ``second``.
_CARRYOVER_SCHEMA = """
    kind string, second bigint, instrument_token bigint, received_at timestamp_ntz, msg_seq bigint, token bigint,
    ltp double, seq bigint, last_price double"""
_MIN_SORT_KEY = -(2**62)


def _join_latest_ticks(messages: DataFrame, ticks: DataFrame, n_rows: int) -> DataFrame:
    """Join each message to its contract's latest tick, unless stale. Only ticks close to a message are sorted."""
    bucket_keys = [INSTRUMENT, "period"]
    bucket = time_bucket_index("received_at", MAX_TICK_AGE_SECONDS)
    required_buckets = messages.select(
        INSTRUMENT, explode(array(bucket - 1, bucket)).alias("period")
    ).distinct()
    ticks = repartition_by_size(
        ticks.withColumn("period", bucket), n_rows, *bucket_keys
    )
    grouped_ticks = ticks.join(
        repartition_by_size(required_buckets, n_rows, *bucket_keys),
        bucket_keys,
        "left_semi",
    ).groupBy(*bucket_keys, "received_at")
    latest_ticks = written(
        grouped_ticks.agg(
            F.max("seq").alias("seq"), max_by("last_price", "seq").alias("price")
        ),
        "ticks",
    )
    tick_lookup = latest_ticks.withColumn("tick", struct("seq", "price", "received_at"))
    matched = as_of_join(
        messages,
        tick_lookup,
        INSTRUMENT,
        "received_at",
        ["tick"],
        5 * MAX_TICK_AGE_SECONDS,
        n_rows,
    )
    is_fresh = add_seconds("tick.received_at", MAX_TICK_AGE_SECONDS) >= col(
        "received_at"
    )
    return matched.withColumn("tick", when(is_fresh, col("tick"))).selectExpr(
        *("msg_seq", "received_at", "token", INSTRUMENT, "ltp"),
        *(
            "tick.seq AS tick_seq",
            "tick.price AS tick_price",
            "ltp - tick.price AS difference",
        ),
    )


class FeedCrosscheck(ForeachBatchJob):
    """Appends each priced NFO message to ``feed_crosscheck`` with its contract's latest tick, unless that is stale.

    Messages are the main stream and ``ticks`` is a second one; each must be read in arrival order. A message is
    written and evicted once both feeds' watermarks pass its second, regardless of which feed is ahead; messages read
    after that are dropped as late. A tick is evicted once it is too old to match any message still to be written.
    """

    name, source = "feed_crosscheck", "feed_messages"
    schema = """
        msg_seq bigint, received_at timestamp_ntz, token bigint, instrument_token bigint, ltp double, tick_seq bigint,
        tick_price double, difference double"""

    def __init__(
        self,
        store: Store,
        ticks: DataFrame,
        instruments: DataFrame,
        contracts: DataFrame,
    ):
        super().__init__(store)
        self.ticks = ticks
        self.shared = materialize_with_stats(
            build_crosswalk(instruments, contracts).select("token", INSTRUMENT).dropna()
        )

    def stages(self, stream: DataFrame, is_last: bool) -> Iterator[Stage]:
        yield from super().stages(stream, is_last)
        if (
            is_last
            and (pending := self.state()) is not None
            and not pending.filter("key.msg_seq IS NOT NULL").isEmpty()
        ):
            self.send_notice(self.store.spark.sql("SELECT 'end' AS kind"))
            yield from super().stages(stream, is_last)

    def transform(self, stream: DataFrame) -> DataFrame:
        rows = self.notices("kind string")
        for kind, source in zip(
            _FEED_KINDS,
            (stream, self.ticks.select(INSTRUMENT, "received_at", "seq", "last_price")),
        ):
            rows = rows.unionByName(
                source.withColumn("kind", lit(kind)), allowMissingColumns=True
            )
        return rows

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        second = epoch_seconds("received_at")
        carryover = self.load_carry(
            _CARRYOVER_SCHEMA, batch_id
        ) or spark.createDataFrame([], _CARRYOVER_SCHEMA).limit(0)
        previous_watermark, feed_watermarks, n_rows = self._progress(
            carryover, batch.withColumn("second", second)
        )
        watermark = min(feed_watermarks.values())

        quotes = feed.decode(
            batch.filter("kind = 'message'").select("msg_seq", "received_at", "payload")
        )
        priced = quotes.filter(
            "exchange = 'NFO' AND ltp IS NOT NULL"
        ).withColumnRenamed("token", "spelt")
        priced = priced.join(self.shared, expr("spelt = string(token)")).dropna(
            subset="msg_seq"
        )
        priced = priced.filter(second >= previous_watermark).select(
            INSTRUMENT, "received_at", "msg_seq", "token", "ltp"
        )
        messages = written(priced, "prices").union(
            carryover.filter("msg_seq IS NOT NULL").select(priced.columns)
        )
        new_ticks, buffered_ticks = (
            rows.filter("last_price > 0").select(
                INSTRUMENT, "received_at", "seq", "last_price"
            )
            for rows in (batch, carryover)
        )
        ready_messages = messages.filter(second < watermark).distinct()
        self.append(
            self.name,
            _join_latest_ticks(
                ready_messages,
                new_ticks.union(buffered_ticks).filter(second < watermark),
                n_rows,
            ),
            batch_id,
        )

        ticks = lookup_join(
            new_ticks, self.shared, INSTRUMENT, "left_semi"
        ).unionByName(buffered_ticks)
        pending = carryover.limit(0)
        for kind, rows in zip(
            _FEED_KINDS,
            (
                messages.filter(second >= watermark),
                ticks.filter(second >= watermark - MAX_TICK_AGE_SECONDS),
            ),
        ):
            watermark_row = spark.sql(f"SELECT {feed_watermarks[kind]}L AS second")
            rows = rows.unionByName(watermark_row, allowMissingColumns=True).withColumn(
                "kind", lit(kind)
            )
            pending = pending.unionByName(rows, allowMissingColumns=True)
        self.save_carry(pending, batch_id)

    @staticmethod
    def _progress(
        carryover: DataFrame, batch: DataFrame
    ) -> tuple[int, dict[str, int], int]:
        """Return the minimum watermark before the batch, each feed's current watermark and the total row count."""
        times = carryover.selectExpr("kind", "second", "second AS before").union(
            batch.selectExpr("kind", "second", "NULL")
        )
        summary = (
            times.groupBy("kind")
            .agg(F.max("before"), F.max("second"), count("*"))
            .fillna(_MIN_SORT_KEY)
        )
        stats_by_kind = {kind: stats for kind, *stats in summary.collect()}
        previous, current, counts = zip(
            *(
                stats_by_kind.get(kind, (_MIN_SORT_KEY, _MIN_SORT_KEY, 0))
                for kind in _FEED_KINDS
            )
        )
        watermarks = dict(zip(_FEED_KINDS, current))
        if "end" in stats_by_kind:
            # Advance just far enough to flush every message, so the job can be resumed with the next session.
            watermarks = {
                kind: max(watermark, watermarks["message"] + 1)
                for kind, watermark in watermarks.items()
            }
        return min(previous), watermarks, sum(counts)

    def state(self, label: str = MAIN_QUERY) -> DataFrame | None:
        """Return the ``key`` and ``value`` of each message and tick pending after the last committed batch."""
        committed_ids = [
            int(name)
            for name in self._files.children(self._own(f"{label}/commits"))
            if name.isdigit()
        ]
        if not committed_ids:
            return None
        pending = self.load_carry(_CARRYOVER_SCHEMA, max(committed_ids) + 1).dropna(
            subset=INSTRUMENT
        )
        key = struct(INSTRUMENT, "received_at", "msg_seq", "seq")
        value = struct("token", "ltp", "last_price")
        return pending.select(key.alias("key"), value.alias("value"))

    def result(self) -> DataFrame:
        return self.store.table(self.name).read(self.schema)
