"""Models with too many language tags for one broadcast, stored as a table and applied one shard at a time."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, first, sort_array, struct

from tickloom.llm.batches import text_batch_udf
from tickloom.llm.rows import explode_copies, row_key
from tickloom.sources.scratch import new_scratch_path

Model = TypeVar("Model")
BatchScorer = Callable[[Model, pa.Array], pa.Array]


def broadcast_model_udf(
    spark: SparkSession, model: Model, scorer: BatchScorer, return_type: str
) -> tuple[Column, Broadcast]:
    """Return a column that applies ``scorer(model, texts)`` to ``text``, and the model's broadcast variable."""
    # Unlike a plain broadcast, cloudpickle also ships the model's class, which may not be installed on executors.
    model_broadcast = spark.sparkContext.broadcast(
        {"pickled": cloudpickle.dumps(model)}
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        if "model" not in (state := model_broadcast.value):
            state["model"] = cloudpickle.loads(state.pop("pickled"))
        return scorer(state["model"], texts)

    return text_batch_udf(score_batch, return_type, "text"), model_broadcast


@dataclass(frozen=True)
class ShardedLanguageModel(Generic[Model]):
    """A stored ``table`` sharded by ``lang``. ``load`` builds a model from one shard of up to ``size`` tags."""

    table: DataFrame
    size: int
    load: Callable[[DataFrame], Model]

    def or_single(self) -> "Model | TagBlocks[Model]":
        """Return the loaded model if all tags fit in one shard, otherwise ``self``."""
        return (
            self.load(self.table)
            if self.table.select("lang").distinct().count() <= self.size
            else self
        )

    def __iter__(self) -> Iterator[Model]:
        remaining = self.table
        while (
            tags := remaining.select("lang").distinct().orderBy("lang").take(self.size)
        ):
            yield self.load(remaining.filter(col("lang") <= tags[-1].lang))
            remaining = self.table.filter(col("lang") > tags[-1].lang)

    def verdicts(
        self, docs: DataFrame, scorer: BatchScorer, return_type: str
    ) -> DataFrame:
        """Return each row's ``row_key``, ``doc_id`` and ``verdicts``, which holds one result per shard in tag order.

        Texts are read once per shard and never shuffled, and only one shard is in memory at a time.
        """
        spark = docs.sparkSession
        key_cols = ["row_key", "doc_id"]
        scratch_path = new_scratch_path(spark, "verdicts")
        for shard_index, model in enumerate(self):
            result_col, model_broadcast = broadcast_model_udf(
                spark, model, scorer, return_type
            )
            scored = docs.select(
                row_key(), col("doc_id").cast("bigint"), result_col
            ).toDF(*key_cols, "verdict")
            scored.write.parquet(f"{scratch_path}/block={shard_index}")
            model_broadcast.destroy()
        grouped = spark.read.parquet(scratch_path).groupBy(*key_cols, "block")
        deduplicated = grouped.agg(
            first("verdict").alias("verdict"), count("*").alias("copies")
        )
        sorted_results = sort_array(collect_list(struct("block", "verdict")))[
            "verdict"
        ].alias("verdicts")
        return explode_copies(
            deduplicated.groupBy(*key_cols, "copies").agg(sorted_results)
        ).select(*key_cols, "verdicts")
