"""Test that intermediate tables are deleted when their workspace exits and other tables are preserved."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import table, tick, values
from tickloom.sources.scratch import (
    built,
    materialize_with_stats,
    get_scratch_root,
    workspace,
    written,
)
from tickloom.streaming.job import ForeachBatchJob
from tickloom.streaming.replay import replay


@pytest.fixture
def shared(spark, configure, tmp_path_factory):
    # Spark's own checkpoint directory is fixed on first use, so initialize it outside the directory under test.
    get_scratch_root(spark)
    scratch_dir = tmp_path_factory.mktemp("shared")
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure("spark.checkpoint.dir", scratch_dir)
    return scratch_dir


def labels(scratch_dir) -> list[str]:
    return sorted(path.name.split("-")[0] for path in scratch_dir.iterdir())


def test_workspace_removes_only_its_own_tables(spark, shared):
    before_df = written(spark.range(1), "before")
    with workspace(spark):
        outer_df = written(spark.range(2), "outer")
        with workspace(spark), ThreadPoolExecutor(1) as pool:
            written(spark.range(3), "inner")
            other_thread_df = pool.submit(written, spark.range(4), "beside").result()
        assert outer_df.count() == 2 and not list(shared.glob("*/inner-*"))
    assert labels(shared) == ["before", "beside"]
    assert (before_df.count(), other_thread_df.count()) == (1, 4)


def test_workspace_is_cleaned_up_on_exception(spark, shared):
    with pytest.raises(KeyError), workspace(spark):
        written(spark.range(1), "inner")
        raise KeyError("staged by the test")
    written(spark.range(1), "after")
    assert labels(shared) == ["after"]


def test_built_keeps_result_and_removes_intermediate_tables(spark, shared):
    result_df = built(
        spark, lambda: written(spark.range(3), "step").filter("id > 0"), "result"
    )
    assert labels(shared) == ["result"] and values(result_df) == [1, 2]


def test_micro_batches_and_replays_clean_up_scratch_tables(spark, shared, store):
    table_counts = []

    class CopyJob(ForeachBatchJob):
        name, source = "copy", "ticks"

        def write_batch(self, batch, batch_id):
            self.append(
                self.name, materialize_with_stats(batch.select("seq")), batch_id
            )
            table_counts.append(len(list(shared.rglob("dimension-*"))))

        def result(self):
            return self.store.table(self.name).read("seq bigint")

    ticks_df = table(spark, "ticks", [tick(seq, "09:15", 1.0) for seq in range(4)])
    assert values(replay(CopyJob(store), ticks_df, "seq"), "seq") == [0, 1, 2, 3]
    assert table_counts == [1, 1] and labels(shared) == []
