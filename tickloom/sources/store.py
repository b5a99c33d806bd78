"""The result store: a directory of plain Parquet tables that any Spark job can read."""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from tickloom.sources.filesystem import FileSystem
from tickloom.sources.scratch import cached, checkpoint, new_scratch_path

_STORE_MARKER_FILE = "_TICKLOOM_STORE"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Part files from the same write share a UUID in their names.
_WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")

# Compact an appended partition after _FEWEST_WRITES writes if its size has doubled, otherwise after _MOST_WRITES.
_FEWEST_WRITES, _MOST_WRITES = 8, 128


class Table:
    """A Parquet table in a store, partitioned by at most one column. Concurrent writers are not supported.

    Writes touch only the affected partitions and return the table, so ``.read()`` can be chained.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._files = FileSystem(spark, path)
        self._schema: StructType | None = None

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the table with the given schema, falling back to the last write's schema, then to schema inference."""
        schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema or self._schema
        )
        if schema is None:
            return self.spark.read.parquet(self.path)
        return self._scan(schema, [self.path] if self._files.exists(self.path) else [])

    def partitions(self) -> list[str]:
        """List the partition values as strings, using only directory names."""
        return list(self._partition_folders())

    def replace(self, df: DataFrame) -> "Table":
        """Overwrite the entire table with ``df``."""
        return self._write(df, "static")

    def replace_partitions(
        self, df: DataFrame, covering: DataFrame | None = None
    ) -> "Table":
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        ``covering`` holds the partition values in scope for this run. Any of those partitions with
        no rows in ``df`` are truncated, so no stale data from an earlier run remains.
        """
        partition_dirs = self._partition_folders() if covering is not None else {}
        if not partition_dirs:
            return self._write(df, "dynamic")
        with cached(df):
            stale_partitions = (
                self._values(covering) - self._values(df)
            ) & partition_dirs.keys()
            self._write(df, "dynamic")
        for value in stale_partitions:
            df.drop(self.partition_by).limit(0).write.mode("overwrite").parquet(
                partition_dirs[value]
            )
        return self

    def write_partition(self, df: DataFrame, value: object) -> None:
        """Overwrite the partition for a numeric or date ``value``, even if ``df`` is empty."""
        df.write.mode("overwrite").parquet(f"{self.path}/{self.partition_by}={value}")

    def read_partition(self, schema: StructType | str, value: object) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.path}/{self.partition_by}={value}"
        )

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        newest_by: str | None = None,
        update: Sequence[str] | None = None,
    ) -> "Table":
        """Insert new rows and update existing rows by ``key``, which must be unique in ``df``.

        With ``newest_by``, an existing row is updated only if the new row is greater in that column. With
        ``update``, only the listed columns are updated. A key must always map to the same partition.
        Only partitions with changes are rewritten, so overlapping loads are cheap.
        """
        if not self._has_rows(df.schema):
            return self.replace_partitions(df)
        key, value_cols = list(key), [name for name in df.columns if name not in key]
        preserved_cols = [name for name in value_cols if update and name not in update]
        preserved_exprs = {
            name: expr(f"IF(_old IS NULL, {name}, _old.{name})")
            for name in preserved_cols
        }
        value_struct = f"struct({', '.join(value_cols)})"
        update_condition = (
            f"{newest_by} > _old.{newest_by}"
            if newest_by
            else f"{value_struct} != _old"
        )
        with cached(df):
            existing_df = self._partitions_of(df).selectExpr(
                *key, f"{value_struct} AS _old"
            )
            changes_df = (
                df.join(existing_df, key, "left")
                .withColumns(preserved_exprs)
                .filter(f"_old IS NULL OR {update_condition}")
            )
            changes_df = checkpoint(changes_df.select(*df.columns))
        if not changes_df.isEmpty():
            self._swap_in(
                changes_df.unionByName(
                    self._partitions_of(changes_df).join(changes_df, key, "anti")
                )
            )
        return self

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> "Table":
        """Overwrite the partitions present in ``df`` with ``merge_fn(existing_df, df)``."""
        if not self._has_rows(df.schema):
            return self.replace_partitions(df)
        with cached(df):
            self._swap_in(merge_fn(self._partitions_of(df), df))
        return self

    def accumulate(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> "Table":
        """Upsert using merge-on-read: append ``df`` as new row versions, which readers resolve with ``merge_fn``.

        Write cost scales with the batch size. ``merge_fn`` must return one row per key and tolerate duplicates,
        which makes replaying a batch idempotent. Partitions with many writes are compacted before the append.
        """
        partition_dirs = self._partition_folders() if self._has_rows(df.schema) else {}
        if not partition_dirs:
            return self._write(df, None)
        with cached(df):
            affected_dirs = (
                partition_dirs[value]
                for value in self._values(df) & partition_dirs.keys()
            )
            if dirs_to_compact := list(filter(self._is_crowded, affected_dirs)):
                self._swap_in(merge_fn(self._scan(df.schema, dirs_to_compact)))
            return self._write(df, None)

    def _is_crowded(self, partition_dir: str) -> bool:
        bytes_per_write = Counter()
        for name, size in self._files.file_sizes(partition_dir).items():
            if match := _WRITE_ID_PATTERN.match(name):
                bytes_per_write[match[1]] += size
        has_doubled = bytes_per_write.total() >= 2 * max(
            bytes_per_write.values(), default=0
        )
        return len(bytes_per_write) >= (_FEWEST_WRITES if has_doubled else _MOST_WRITES)

    def _swap_in(self, df: DataFrame) -> None:
        """Overwrite partitions with data derived from those same partitions.

        Spark replaces partitions one at a time, so the data is first written to a staging directory.
        If the job is interrupted mid-swap, the next batch write completes the swap from the staged data.
        """
        df.write.mode("overwrite").parquet(f"{self.path}.swap/rows")
        self._files.set_flag(f"{self.path}.swap/unfinished", True)
        self._finish_swap(df.schema)

    def _finish_swap(self, schema: StructType) -> None:
        if self._files.flag(f"{self.path}.swap/unfinished"):
            self._write(
                self.spark.read.schema(schema).parquet(f"{self.path}.swap/rows"),
                "dynamic",
            )
            self._files.set_flag(f"{self.path}.swap/unfinished", False)

    def _has_rows(self, schema: StructType) -> bool:
        self._schema = schema
        self._finish_swap(schema)
        return any(
            not name.startswith(("_", ".")) for name in self._files.children(self.path)
        )

    def _partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions present in ``df``."""
        if not self.partition_by:
            return self.read(df.schema)
        partition_dirs = self._partition_folders()
        return self._scan(
            df.schema,
            [
                partition_dirs[value]
                for value in self._values(df) & partition_dirs.keys()
            ],
        )

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .selectExpr(*schema.names)
        )

    def _write(self, df: DataFrame, overwrite_mode: str | None) -> "Table":
        """Overwrite all partitions ("static"), overwrite those present in ``df`` ("dynamic"), or append (None)."""
        writer = df.write
        if self.partition_by:
            # Rebalance so that small partitions get a single file and large ones are split across tasks.
            writer = df.hint("rebalance", self.partition_by).write.partitionBy(
                self.partition_by
            )
        if overwrite_mode:
            writer = writer.option("partitionOverwriteMode", overwrite_mode)
        writer.mode("overwrite" if overwrite_mode else "append").parquet(self.path)
        self._schema = df.schema
        return self

    def _partition_folders(self) -> dict[str, str]:
        prefix = f"{self.partition_by}="
        return {
            unquote(name.removeprefix(prefix)): f"{self.path}/{name}"
            for name in self._files.children(self.path)
            if name.startswith(prefix)
        }

    def _values(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in ``df``. The result holds only one value per partition."""
        partition_value = coalesce(
            col(self.partition_by).cast("string"), lit(_NULL_PARTITION)
        )
        return {row[0] for row in df.select(partition_value).distinct().collect()}


@dataclass(frozen=True)
class Store:
    """A root directory with one subdirectory per table.

    Jobs overwrite tables and partitions on rerun. To avoid overwriting unrelated data, a new store
    must be created in an empty directory, where it writes a marker file.
    """

    spark: SparkSession
    root: str

    def __post_init__(self):
        fs = FileSystem(self.spark, self.root)
        if not fs.exists(self.path(_STORE_MARKER_FILE)):
            if fs.children(self.root):
                raise FileExistsError(f"{self.root} is not a store and not empty")
            fs.set_flag(self.path(_STORE_MARKER_FILE), True)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "store"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, partition_by: str | None = None) -> Table:
        return Table(self.spark, self.path(name), partition_by)
