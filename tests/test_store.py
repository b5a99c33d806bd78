import shutil
from functools import partial

import pytest

from tests.builders import table, values
from tickloom.operators.skew import latest
from tickloom.sources import csv_files
from tickloom.sources.scratch import new_scratch_path
from tickloom.sources.store import Store, Table

SCHEMA = "id int, part string, version int, note string"


@pytest.fixture
def rows(spark):
    return lambda *data: spark.createDataFrame(list(data), SCHEMA).coalesce(1)


@pytest.mark.parametrize("partition_by", ["part", None])
def test_upsert_keeps_latest_version(store, rows, partition_by):
    target = store.table("notes", partition_by)
    assert target.read(SCHEMA).count() == 0
    target.upsert(
        rows((1, "a", 2, "kept"), (2, "a", 1, "old"), (3, None, 1, "old")),
        ["id"],
        newest_by="version",
    )
    updates_df = rows(
        (1, "a", 1, "stale"),
        (2, "a", 2, None),
        (3, None, 2, "new"),
        (4, "b/c", 1, "new"),
    )
    stored_df = target.upsert(updates_df, ["id"], newest_by="version").read()
    assert values(stored_df) == [
        (1, "a", 2, "kept"),
        (2, "a", 2, None),
        (3, None, 2, "new"),
        (4, "b/c", 1, "new"),
    ]


def test_upsert_rewrites_only_changed_partitions(store, rows):
    target = store.table("notes", "part")
    files_before = set(
        target.upsert(rows((1, "a", 1, None), (2, "b", 1, "x")), ["id"])
        .read()
        .inputFiles()
    )
    stored_df = target.upsert(
        rows((1, "a", 9, None), (2, "b", 9, "y")), ["id"], update=["note"]
    ).read()
    assert values(stored_df) == [(1, "a", 1, None), (2, "b", 1, "y")]
    assert [
        "part=a" in path for path in files_before & set(stored_df.inputFiles())
    ] == [True]


def test_accumulate_compacts_only_partitions_with_many_files(store, rows):
    target = store.table("notes", "part")
    deduplicate = partial(latest, key="id", order="version")
    (untouched_file,) = (
        target.accumulate(rows((0, "quiet", 0, "")), deduplicate).read().inputFiles()
    )
    for version in range(10):
        stored_df = target.accumulate(
            rows((1 + version % 2, "busy", version, "")), deduplicate
        ).read()
    assert values(deduplicate(stored_df), "id", "version") == [(0, 0), (1, 8), (2, 9)]
    assert untouched_file in stored_df.inputFiles() and len(stored_df.inputFiles()) == 4


def test_upsert_interrupted_during_partition_swap_loses_no_data(
    store, rows, monkeypatch
):
    target = store.table("notes", "part")
    target.upsert(rows((1, "a", 1, "first")), ["id"])

    def drop_partition_and_fail(self, *_):
        shutil.rmtree(f"{self.path}/part=a")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_write", drop_partition_and_fail)
        target.upsert(rows((2, "a", 1, "second")), ["id"])
    assert values(
        target.upsert(rows((2, "a", 1, "second")), ["id"]).read(), "note"
    ) == ["first", "second"]


def test_replace_partitions_clears_covered_partition_without_new_rows(store, rows):
    target = store.table("notes", "part")
    target.replace_partitions(rows((1, "a", 1, ""), (2, "b=", 1, ""), (3, "c", 1, "")))
    df = target.replace_partitions(
        rows((4, "a", 1, "")), covering=rows((0, "a", 0, ""), (0, "b=", 0, ""))
    ).read()
    assert values(df, "id") == [3, 4]


def test_store_rejects_directory_with_unrelated_content(spark, store, tmp_path):
    assert Store(spark, store.root) == store
    with pytest.raises(FileExistsError):
        Store(spark, str(tmp_path))


def test_scratch_path_uses_session_checkpoint_dir(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure("spark.checkpoint.dir", tmp_path)
    assert new_scratch_path(spark, "x").startswith(f"{tmp_path}/x-")


def test_read_watchlist_preserves_line_order(spark, tmp_path):
    (tmp_path / "list.csv").write_bytes(b'B,1\r\n\r\nA ,2.0\r\n"C,D"\r\n\r\nB,3\r\n')
    df = csv_files.read_watchlist(spark, str(tmp_path / "list.csv")).orderBy("line_no")
    assert [(row.symbol, row.lots) for row in df.collect()] == [
        ("B", "1"),
        ("A ", "2.0"),
        ("C,D", None),
        ("B", "3"),
    ]


@pytest.mark.parametrize("first", ["NIFTY\r", "A\rB", "A\r\nB"])
def test_line_break_in_first_symbol_is_not_parsed_as_line_separator(
    spark, tmp_path, first
):
    records = [(first, "2\r"), ("C\nD", "1")]
    df = table(
        spark,
        "watchlist",
        [dict(line_no=n, symbol=s, lots=lots) for n, (s, lots) in enumerate(records)],
    )
    csv_files.write_watchlist(df, str(tmp_path / "list"))
    loaded_df = csv_files.read_watchlist(
        spark, str(tmp_path / "list"), csv_files.LINE_END
    )
    assert values(loaded_df, "symbol", "lots") == sorted(records)


def test_csv_round_trip_preserves_text(spark, tmp_path):
    # Synthetic names that exercise CSV edge cases.
    names = [
        '"',
        "a\rb",
        "a\r\nb",
        "\n",
        "\t",
        " ",
        ",",
        '\\"',
        "\\",
        "null",
        "NaN",
        "x\0y",
        "\ufeffx",
        "y" * 50_000,
    ]
    scrips_df = table(
        spark,
        "scrip_master",
        [{"trading_symbol": name, "strike_price": 0.1 + 0.2} for name in names],
    )
    csv_files.write_scrip_file(scrips_df, str(tmp_path / "scrips"))
    assert values(csv_files.read_scrip_file(spark, str(tmp_path / "scrips"))) == values(
        scrips_df
    )

    watchlist_df = table(
        spark,
        "watchlist",
        [{"line_no": n, "symbol": name} for n, name in enumerate(names)],
    )
    csv_files.write_watchlist(watchlist_df, str(tmp_path / "list"))
    loaded_df = csv_files.read_watchlist(spark, str(tmp_path / "list"))
    assert [row.symbol for row in loaded_df.sort("line_no").collect()] == names


def test_read_scrip_file_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "scrips.csv").write_text(
        "name,exchange,instrument,tradingSymbol,expiryDate,strikePrice\nA,,,B,,\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|header"):
        csv_files.read_scrip_file(spark, str(tmp_path / "scrips.csv")).collect()
