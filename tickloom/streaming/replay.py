"""Replay a recorded table through a streaming job in arrival order."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx

from tickloom.functions.columns import column
from tickloom.sources.filesystem import FileSystem
from tickloom.sources.scratch import get_scratch_root
from tickloom.sources.tables import read_stream
from tickloom.streaming.job import StreamJob


def replay(
    job: StreamJob, recorded_df: DataFrame, order: Column | str, deliveries: int = 2
) -> DataFrame:
    """Split the data into chunks by the numeric ``order`` column, feed them to the job and return its result.

    The job is stopped after each chunk and resumed for the next, as it would be between sessions.
    It requires a store that it has not run on before.
    """
    quantiles = [n / deliveries for n in range(1, deliveries)]
    boundaries = (
        quantiles
        and recorded_df.agg(
            percentile_approx(order, quantiles, 100 * deliveries)
        ).first()[0]
    ) or []
    chunk_col = sum(
        ((column(order) > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    for chunk_id, stream in deliver(
        recorded_df, job.source, chunk_col, range(deliveries)
    ):
        if chunk_id == deliveries - 1:
            job.end_input()
        job.catch_up(stream)
    return job.result()


def deliver(
    recorded_df: DataFrame,
    source: str,
    chunk_col: Column,
    chunk_ids: Sequence[int] | None = None,
) -> Iterator[tuple[int, DataFrame]]:
    """Partition the data by ``chunk_col`` and add one chunk at a time to a file stream, yielding its ID and the stream.

    By default, all chunks are delivered in ascending order. Their files are deleted at the end.
    """
    spark = recorded_df.sparkSession
    fs = FileSystem(spark, get_scratch_root(spark))
    with fs.temporary_folder() as temp_dir:
        recorded_df.withColumn("piece", chunk_col).write.partitionBy("piece").parquet(
            f"{temp_dir}/pieces"
        )
        written_ids = [
            int(name[len("piece=") :])
            for name in fs.children(f"{temp_dir}/pieces")
            if name.startswith("piece=")
        ]
        fs.make_folder(f"{temp_dir}/inbox")
        stream = read_stream(spark, f"{temp_dir}/inbox/*", source)
        for chunk_id in sorted(written_ids) if chunk_ids is None else chunk_ids:
            if chunk_id in written_ids:
                fs.rename(
                    f"{temp_dir}/pieces/piece={chunk_id}",
                    f"{temp_dir}/inbox/{chunk_id}",
                )
            yield chunk_id, stream
