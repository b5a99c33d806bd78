"""A bucketed archive of minute bars, laid out so that computing indicators needs no shuffle or row count."""

import hashlib
import json
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from tickloom.functions.clock import date_of
from tickloom.operators.bars import HAS_ALL_PRICES, INSTRUMENT, PRICES, complete
from tickloom.operators.blocks import with_day_spans_from_counts
from tickloom.operators.series import Series
from tickloom.operators.skew import hot_key_rows, spread, get_task_count
from tickloom.sources.filesystem import FileSystem
from tickloom.sources.schemas import SCHEMAS, check_schema
from tickloom.sources.store import Store


class BarArchive:
    """Deduplicated bars in ``<name>/bars``: partitioned by date, bucketed by instrument, sorted by instrument and time.

    Spark reads each bucket across all dates in one task and knows that it contains whole series. ``<name>/days``
    stores bar counts per instrument and date. A small statistics file stores the length of the longest series, which
    determines whether any series must be split. The number of ``buckets`` sets the read parallelism. It is fixed when
    the archive is created and defaults to the session's number of shuffle partitions. Any session can open the
    archive, with or without a metastore. Concurrent writers are not supported.
    """

    def __init__(
        self, store: Store, name: str = "bar_archive", buckets: int | None = None
    ):
        self._spark = store.spark
        self._files = FileSystem(store.spark, store.root)
        self._bars, self._days = (
            store.table(f"{name}/{subdir}", "session_date")
            for subdir in ("bars", "days")
        )
        self._totals_file, layout_file = (
            store.path(f"{name}/{stem}.json") for stem in ("totals", "layout")
        )
        if not self._files.read_text(layout_file):
            self._files.write_text(
                layout_file,
                json.dumps({"buckets": buckets or get_task_count(store.spark)}),
            )
        self.buckets = json.loads(self._files.read_text(layout_file))["buckets"]
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"{name} was made with {self.buckets} buckets, not {buckets}"
            )

    def add(self, minute_bars: DataFrame) -> "BarArchive":
        """Append new bars. Batches may overlap, repeat or arrive out of order; stored bars are never updated.

        Only the batch's date partitions are read and recounted, unless the previous load was interrupted.
        """
        key = [INSTRUMENT, "ts"]
        table_name = self._registered()
        check_schema(minute_bars, "minute_bars")
        batch = minute_bars.select(
            *key, *PRICES, "volume", date_of().alias("session_date")
        )
        is_batch_date = col("session_date").isin(
            [day for (day,) in batch.select("session_date").distinct().collect()]
        )
        new_bars = batch.dropDuplicates(key).join(
            self._spark.table(table_name).filter(is_batch_date), key, "left_anti"
        )

        needs_recount = is_batch_date if self._totals() else lit(True)
        self._files.write_text(self._totals_file, "")
        # This matches Spark's bucket ID expression, so each load writes one file per date and bucket.
        spread(
            new_bars, "session_date", pmod(F.hash(INSTRUMENT), lit(self.buckets))
        ).write.insertInto(table_name)

        count_exprs = expr("count(*) AS n_bars"), expr(
            f"count_if({HAS_ALL_PRICES}) AS n_complete"
        )
        stored_bars = self._spark.table(table_name).filter(needs_recount)
        self._days.replace_partitions(
            stored_bars.groupBy(INSTRUMENT, "session_date").agg(*count_exprs)
        )
        lengths = (
            self.day_counts().groupBy(INSTRUMENT).agg(F.sum("n_bars").alias("length"))
        )
        totals = lengths.selectExpr(
            "count(*) AS series", "sum(length) AS bars", "max(length) AS longest"
        ).fillna(0)
        self._files.write_text(self._totals_file, json.dumps(totals.first().asDict()))
        return self

    def bars(self, since: date = date.min) -> DataFrame:
        """Return the bars on or after ``since``. Filtering on ``instrument_token`` enables bucket pruning."""
        return (
            self._spark.table(self._registered())
            .filter(f"session_date >= DATE'{since}'")
            .drop("session_date")
        )

    def day_counts(self) -> DataFrame:
        """Return ``n_bars`` and ``n_complete`` (bars with all four prices) per instrument and ``session_date``."""
        return self._days.read(
            f"{INSTRUMENT} bigint, session_date date, n_bars bigint, n_complete bigint"
        )

    def series(self, complete_only: bool = False, since: date = date.min) -> Series:
        """Return a series for ``compute``, optionally only bars with all four prices. Planning scans no bars."""
        bars = complete(self.bars(since)) if complete_only else self.bars(since)
        totals = self._totals()
        if totals is None:
            return Series.of(bars, has_repeats=False)
        if totals["longest"] > hot_key_rows(self._spark):
            day_counts = self.day_counts().filter(f"session_date >= DATE'{since}'")
            day_counts = (
                day_counts.withColumn("n_bars", col("n_complete"))
                if complete_only
                else day_counts
            )
            bars = with_day_spans_from_counts(bars, [INSTRUMENT], day_counts)
        return Series(bars, [INSTRUMENT], has_repeats=False)

    def _totals(self) -> dict | None:
        """Return the stored totals, or None if they may be stale."""
        return json.loads(self._files.read_text(self._totals_file) or "null")

    def _registered(self) -> str:
        """Register the bucketed table and its current partitions in the session catalog, and return its name."""
        table_name = f"tickloom_bars_{hashlib.sha256(self._bars.path.encode()).hexdigest()[:16]}_{self.buckets}"
        self._files.make_folder(self._bars.path)
        location = (
            self._files.qualified(self._bars.path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({SCHEMAS["minute_bars"]}, session_date date) USING parquet
                PARTITIONED BY (session_date)
                CLUSTERED BY ({INSTRUMENT}) SORTED BY ({INSTRUMENT}, ts) INTO {self.buckets} BUCKETS
                LOCATION '{location}'"""
        )
        if partition_specs := " ".join(
            f"PARTITION (session_date = '{day}')" for day in self._bars.partitions()
        ):
            self._spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}"
            )
        self._spark.catalog.refreshTable(table_name)
        return table_name
