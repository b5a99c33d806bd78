"""Streaming tables built from the order broker's JSON market feed."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from tickloom.functions.clock import date_of
from tickloom.operators import feed
from tickloom.streaming.current import UpsertAggregationJob
from tickloom.streaming.job import Stage, StreamJob


class FeedDecoder(StreamJob):
    """Appends typed quotes to ``quotes``, partitioned by route, and rejected messages to ``quarantined_messages``.

    Both tables are partitioned by arrival date and use Spark's commit log, so the partition count does not grow with
    the number of batches and other streams can read from them. Connection acknowledgements are dropped.
    """

    name, source = "quotes", "feed_messages"
    schema = """
        msg_seq bigint, route string, feed_time timestamp_ntz, exchange string, token string,
        symbol_name string, ltp double, perc_chg double, abs_chg double, volume bigint, open double,
        high double, low double, close double, avg_price double, upper_circuit double, lower_circuit double,
        oi double, ltq double, tbq double, tsq double, extra array<struct<key: string, value: string>>"""

    def stages(self, stream: DataFrame, is_last: bool) -> Iterator[Stage]:
        routed = feed.route_messages(stream)
        session_date = date_of("received_at").alias("session_date")
        yield [
            self.to_log(
                feed.parse_quotes(routed).select("*", session_date),
                self.name,
                by=["route"],
            ),
            self.to_log(
                feed.rejected_messages(routed).select("*", session_date),
                "quarantined_messages",
                "quarantine",
            ),
        ]

    def result(self) -> DataFrame:
        return self.store.table(self.name).read(self.schema)


class QuoteBook(UpsertAggregationJob):
    """Maintains ``quote_book``, the last known value of each field per contract. Batches may arrive in any order."""

    name, source, key = "quote_book", "feed_messages", feed.QUOTE_KEY
    schema = """
        exchange string, token string, symbol_name string, feed_time timestamp_ntz, ltp double, open double,
        high double, low double, close double, volume bigint, oi double, n_messages bigint, last_seq bigint"""

    def transform(self, stream: DataFrame) -> DataFrame:
        return feed.quote_book(feed.decode(stream))
