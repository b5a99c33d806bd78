"""Store a tokenized corpus in Parquet list columns that support selective reads.

``documents/`` holds one row per document, sorted by ``doc_id``. Each file covers one id range, called a *part*.
``parts/`` holds each part's start offset in the global token stream. Because the rows are sorted, row-group
statistics and page indexes narrow a read by id or position to a few pages. Metadata is stored in separate
columns, so it can be read without scanning any tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from tickloom.llm.batches import make_list_array, split_batches_by_bytes
from tickloom.llm.rows import sanitize_text
from tickloom.llm.tokens import TextEncoder
from tickloom.operators.skew import get_task_count

_DOCUMENTS_SCHEMA = (
    "part int, doc_id bigint, offset bigint, n_tokens bigint, ids array<int>"
)
_PARTS_SCHEMA = "part int, part_start bigint, part_tokens bigint, longest bigint"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet writer settings for token ids.

    ``dictionary`` encoding bit-packs ids according to the number of distinct ids in the row group. ``delta`` encoding
    needs no dictionary page, so each page decodes independently. Smaller pages make selective reads cheaper.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding must be 'dictionary' or 'delta', not {self.encoding!r}"
            )
        return {
            "compression": self.compression,
            # Parquet v2 delta-encodes non-dictionary integers, which suits the ascending metadata columns.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            # Row sizes vary widely, so the writer must check its buffer sizes more often than the default.
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "16",
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for the token files under ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        layout: StorageLayout = StorageLayout(),
    ) -> "TokenFiles":
        """Tokenize each full text with the file at ``tokenizer_path``, append ``end_id``, and write to a new ``path``.

        A null or empty text encodes to just ``end_id``. Null ids sort first. Rows with duplicate ids are all written,
        ordered by text hash, and may span parts. Other columns are ignored, and empty input produces empty files.
        Texts are shuffled once; tokens are never shuffled.
        """
        spark = docs.sparkSession
        encoder = TextEncoder.per_worker(spark, tokenizer_path, end_id)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batch_offset = 0
            for batch in split_batches_by_bytes(batches):
                ids, offsets = encoder.get()(batch["text"])
                token_columns = {
                    "offset": batch_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": make_list_array(ids, offsets),
                }
                yield pa.record_batch(
                    {"part": batch["part"], "doc_id": batch["doc_id"], **token_columns}
                )
                batch_offset += len(ids)

        texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        sort_keys = ["doc_id", xxhash64("text")]
        sorted_texts = texts.repartitionByRange(
            get_task_count(spark), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        encoded = sorted_texts.withColumn("part", spark_partition_id()).mapInArrow(
            encode_partition, _DOCUMENTS_SCHEMA
        )
        encoded.write.options(**layout.options()).parquet(f"{path}/documents")

        files = cls(spark, path)
        by_part = files._documents().groupBy("part")
        part_sizes = by_part.agg(
            F.sum("n_tokens").alias("size"), F.max("n_tokens").alias("longest")
        )
        part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
        parts = part_sizes.select(
            "part",
            part_start.alias("part_start"),
            col("size").alias("part_tokens"),
            "longest",
        )
        parts.write.parquet(f"{path}/parts")
        return files

    def documents(self) -> DataFrame:
        """Return ``doc_id``, the global token offset ``start``, ``n_tokens`` and ``ids``. Id filters are pushed down."""
        joined = self._documents().join(self._parts(), "part")
        return joined.selectExpr(
            "doc_id", "part_start + offset AS start", "n_tokens", "ids"
        )

    def metadata(self) -> DataFrame:
        """Return `documents` without reading the ``ids`` column."""
        return self.documents().drop("ids")

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)`` as ``doc_id``, ``start`` and ``ids`` for each overlapping document."""
        predicate = lit(False)
        overlapping_parts = self._parts().filter(
            (col("part_start") < stop) & (expr("part_start + part_tokens") > start)
        )
        first, last = overlapping_parts.select(
            F.min(struct("*")), F.max(struct("*"))
        ).first()
        if first and start < stop:
            part, offset = col("part"), col("offset")
            predicate = (
                part.between(first.part, last.part)
                & (
                    (part > first.part)
                    | (offset > start - first.part_start - first.longest)
                )
                & ((part < last.part) | (offset < stop - last.part_start))
            )
        joined = self._documents().filter(predicate).join(self._parts(), "part")
        doc_start = expr("part_start + offset")
        slice_start = greatest(doc_start, lit(start))
        slice_stop = least(doc_start + col("n_tokens"), lit(stop))
        ids = F.slice(
            "ids",
            (slice_start - doc_start + 1).cast("int"),
            (slice_stop - slice_start).cast("int"),
        )
        return joined.filter(slice_start < slice_stop).select(
            "doc_id", slice_start.alias("start"), ids.alias("ids")
        )

    def _documents(self) -> DataFrame:
        return self.spark.read.schema(_DOCUMENTS_SCHEMA).parquet(
            f"{self.path}/documents"
        )

    def _parts(self) -> DataFrame:
        # Small enough to broadcast: one row per write task.
        return broadcast(
            self.spark.read.schema(_PARTS_SCHEMA).parquet(f"{self.path}/parts")
        )
