"""Readers for input tables, stored as ``<name>.parquet`` files or directories under one data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.schemas import SCHEMAS, check_schema


@dataclass(frozen=True)
class Inputs:
    """Reads input tables by name, e.g. ``inputs["ticks"]``.

    By default the declared schema is applied without opening any files. With ``checked``, the file
    schema is validated first, so a missing column raises an error instead of being read as nulls.
    """

    spark: SparkSession
    folder: str
    checked: bool = False

    def __getitem__(self, table: str) -> DataFrame:
        path = f"{self.folder}/{table}.parquet"
        if self.checked:
            return check_schema(self.spark.read.parquet(path), table)
        return self.spark.read.schema(SCHEMAS[table]).parquet(path)

    def stream(self, table: str) -> DataFrame:
        """Read the table as a file stream. Row order is not guaranteed."""
        # Use a glob pattern so the path can be either a single file or a directory.
        return read_stream(self.spark, f"{self.folder}/{{{table}.parquet}}", table)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return Inputs(spark, data_dir)[table]


def read_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive under ``path``, oldest first, using the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
