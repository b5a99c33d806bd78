"""Exact distributed ranking of multiple columns, producing the sums needed for rank correlations.

To avoid shuffling each row once per column pair, each key's rows are stored in dictionary-encoded blocks. Only a
block's distinct values and their counts are shuffled to the ranking tasks, each of which handles one value range of
one column. The ranks are then shuffled back to their block. Ties are therefore aggregated before the shuffle, and no
task processes more than one block or range at a time.

A column is ranked separately for each partner (a column it is paired with), over the rows where both are non-null.
A rank is the number of smaller rows minus the number of larger rows. This equals twice the centred average rank, so
it is always an integer.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructType

from tickloom.operators.groups import rebatch_as_tables
from tickloom.operators.skew import hot_key_rows, repartition_by_size
from tickloom.sources.scratch import materialize_with_stats, written

# Number of rows a task encodes at a time, and number of sampled values (marks) per range.
_ROWS_AT_ONCE, _MARKS_PER_RANGE = 250_000, 256

_BLOCK_SCHEMA = "_columns array<struct<values: binary, counts: binary, codes: binary, marks: array<double>>>, _size bigint"
_SLICE_SCHEMA = "_block bigint, _column int, _range int, _values binary, _counts binary, _outside array<bigint>"
_RANKS_SCHEMA = "_block bigint, _column int, _range int, _data binary"
_SUMS_SCHEMA = "first bigint, second bigint, n_rows bigint, joint double, first_own double, second_own double"


def _packed(values: np.ndarray) -> bytes:
    """Compress 64-bit values with zstd, byte-shuffling them first so that small values compress well."""
    byte_planes = values.ravel().view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def _unpack_ints(data: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"), np.uint8
    )
    return np.stack(np.split(byte_planes, 8), axis=1).ravel().view(np.int64)


def _pack_deltas(sorted_values: np.ndarray) -> bytes:
    """Delta-encode closely spaced values and compress them with `_packed`. A cumulative sum restores them."""
    return _packed(np.diff(sorted_values.ravel().view(np.int64), prepend=0))


def _prepend_keys(
    keys: pa.Table, rows: list[dict], schema: pa.Schema | None = None
) -> pa.Table:
    """Build a table from ``rows``, prepending the first row of ``keys`` to each."""
    key_table = keys.take([0] * len(rows))
    value_table = pa.Table.from_pylist(rows, schema)
    return pa.table(
        [*key_table.columns, *value_table.columns],
        [*key_table.column_names, *value_table.column_names],
    )


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], key: list[str], n_first: int, step: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each column as distinct values, counts per partner and a code per row. Code 0 means null."""
    fields = {
        **dict.fromkeys(("values", "counts", "codes"), pa.binary()),
        "marks": pa.list_(pa.float64()),
    }
    schema = pa.schema({"_columns": pa.list_(pa.struct(fields)), "_size": pa.int64()})
    rng = np.random.default_rng(0)
    for table in rebatch_as_tables(batches, _ROWS_AT_ONCE):
        indexed_keys = table.select(key).append_column(
            "_row", pa.array(np.arange(len(table)))
        )
        for row_indices in indexed_keys.group_by(key, use_threads=False).aggregate(
            [("_row", "list")]
        )["_row_list"]:
            block = table.take(row_indices.values)
            encoded_columns = []
            value_columns = block.drop_columns(key).columns
            valid_masks = [column.is_valid().to_numpy() for column in value_columns]
            for column_index, (column, is_valid) in enumerate(
                zip(value_columns, valid_masks)
            ):
                values, inverse = np.unique(
                    column.to_numpy()[is_valid], return_inverse=True
                )
                partner_masks = (
                    valid_masks[n_first:]
                    if column_index < n_first
                    else valid_masks[:n_first]
                )
                counts = np.array(
                    [
                        np.bincount(inverse[mask[is_valid]], minlength=len(values))
                        for mask in partner_masks
                    ]
                )
                codes = np.zeros(len(block), np.int64)
                codes[is_valid] = inverse + 1
                samples = values[rng.integers(step) :: step]
                encoded_columns.append(
                    dict(
                        zip(
                            fields,
                            (
                                _pack_deltas(values),
                                _packed(counts),
                                _packed(codes),
                                samples,
                            ),
                        )
                    )
                )
            yield from _prepend_keys(
                block.select(key),
                [{"_columns": encoded_columns, "_size": len(block)}],
                schema,
            ).to_batches()


def _slice_blocks_by_range(
    batches: Iterator[pa.RecordBatch], key: list[str], partners: list[int]
) -> Iterator[pa.RecordBatch]:
    """Split each block's values by range. ``_outside`` is the block's row count below the range minus that above it."""
    fields = {
        "_range": pa.int32(),
        "_values": pa.binary(),
        "_counts": pa.binary(),
        "_outside": pa.list_(pa.int64()),
    }
    for block_column in rebatch_as_tables(batches, 1):
        (row,) = block_column.drop_columns(key).to_pylist()
        values = _unpack_ints(row["_values"]).cumsum().view(np.float64)
        counts = _unpack_ints(row["_counts"]).reshape(
            partners[row["_column"]], len(values)
        )
        cum_counts = np.pad(counts.cumsum(axis=1), [(0, 0), (1, 0)])
        bounds = [0, *np.searchsorted(values, row["_cuts"] or []), len(values)]
        slices = []
        for range_index, (start, end) in enumerate(pairwise(bounds)):
            rank_offsets = cum_counts[:, start] + cum_counts[:, end] - cum_counts[:, -1]
            slice_row = (
                range_index,
                _pack_deltas(values[start:end]),
                _packed(counts[:, start:end]),
                rank_offsets,
            )
            slices.append(dict(zip(fields, slice_row)))
        yield from _prepend_keys(
            block_column.select([*key, "_block", "_column"]), slices, pa.schema(fields)
        ).to_batches()


def _rank_range(pieces: pa.Table) -> pa.Table:
    """Replace the values in each slice of a range with their ranks for each partner column."""
    values = [
        _unpack_ints(data).cumsum().view(np.float64)
        for data in pieces["_values"].to_pylist()
    ]
    rank_offsets = np.sum(pieces["_outside"].to_pylist(), axis=0)
    counts = np.hstack(
        [
            np.split(_unpack_ints(data), len(rank_offsets))
            for data in pieces["_counts"].to_pylist()
        ]
    )
    _, inverse = np.unique(np.concatenate(values), return_inverse=True)
    tie_counts = np.array(
        [np.bincount(inverse, weights) for weights in counts], np.int64
    )
    ranks = (
        2 * tie_counts.cumsum(axis=1)
        - tie_counts
        + (rank_offsets - tie_counts.sum(axis=1))[:, None]
    )
    indices_by_slice = np.split(
        inverse, np.cumsum([len(slice_values) for slice_values in values])[:-1]
    )
    data = pa.array(
        [_pack_deltas(ranks.take(indices, axis=1)) for indices in indices_by_slice],
        pa.binary(),
    )
    return pieces.drop_columns(["_values", "_counts", "_outside"]).append_column(
        "_data", data
    )


def _sum_block(
    parts: pa.Table, key: list[str], n_first: int, partners: list[int]
) -> pa.Table:
    """Compute a block's rank sums per column pair. Each column's parts are its codes, then the ranks for each range."""
    parts_by_column = [[] for _ in partners]
    codes = []
    ranks = []
    sums = []
    for part in (
        parts.select(["_column", "_range", "_data"]).sort_by("_range").to_pylist()
    ):
        parts_by_column[part["_column"]].append(_unpack_ints(part["_data"]))
    for (column_codes, *rank_deltas), n_partners in zip(parts_by_column, partners):
        codes.append(column_codes)
        ranks.append(
            np.hstack(
                [
                    deltas.cumsum().reshape(n_partners, len(deltas) // n_partners)
                    for deltas in rank_deltas
                ]
            ).astype(float)
        )
    for first, second in product(range(n_first), range(len(partners) - n_first)):
        left_codes = codes[first]
        right_codes = codes[n_first + second]
        both_valid = (left_codes > 0) & (right_codes > 0)
        a = ranks[first][second][left_codes[both_valid] - 1]
        b = ranks[n_first + second][first][right_codes[both_valid] - 1]
        products = {
            "joint": (a * b).sum(),
            "first_own": (a * a).sum(),
            "second_own": (b * b).sum(),
        }
        sums.append({"first": first, "second": second, "n_rows": len(a), **products})
    return _prepend_keys(parts.select(key), sums)


def rank_sums(
    df: DataFrame, key: list[str], first_cols: list[str], second_cols: list[str]
) -> DataFrame:
    """Compute rank sums per key and column pair, with ``first`` and ``second`` as indices into the two column lists.

    ``n_rows`` counts the rows where both columns are non-null. ``joint`` is the sum of their rank products, and
    ``first_own`` and ``second_own`` are the sums of their squared ranks.
    """
    partner_counts = [len(second_cols)] * len(first_cols) + [len(first_cols)] * len(
        second_cols
    )
    range_size = hot_key_rows(df.sparkSession)
    sample_step = max(1, range_size // _MARKS_PER_RANGE)
    value_cols = (
        col(name).cast("double").alias(f"_{index}")
        for index, name in enumerate([*first_cols, *second_cols])
    )
    df = df.select(*(key or [lit(0).alias("_all")]), *value_cols)
    group_keys = key or ["_all"]

    def build_keyed_schema(ddl: str) -> StructType:
        return StructType([*df.select(*group_keys).schema, *StructType.fromDDL(ddl)])

    encode = partial(
        _encode_blocks, key=group_keys, n_first=len(first_cols), step=sample_step
    )
    blocks = df.mapInArrow(encode, build_keyed_schema(_BLOCK_SCHEMA)).withColumn(
        "_block", monotonically_increasing_id()
    )
    exploded = blocks.selectExpr(
        *group_keys, "_block", "_size", "posexplode(_columns) AS (_column, _parts)"
    )
    field_exprs = (
        f"_parts.{name} AS _{name}" for name in ("values", "counts", "codes", "marks")
    )
    materialized = written(
        exploded.selectExpr("*", *field_exprs).drop("_parts"),
        "blocks",
        has_large_rows=True,
    )
    (total_rows,) = (
        materialized.filter("_column = 0").selectExpr("coalesce(sum(_size), 0)").first()
    )

    # The samples only balance range sizes. There is one split point per range, and none for a key that fits one task.
    column_keys = [*group_keys, "_column"]
    row_number = F.row_number().over(Window.partitionBy(*column_keys).orderBy("_mark"))
    samples = materialized.select(
        *column_keys, explode("_marks").alias("_mark")
    ).withColumn("_place", row_number)
    boundary_samples = samples.filter(
        f"_place % {range_size // sample_step} = 0"
    ).groupBy(*column_keys)
    split_points = materialize_with_stats(
        boundary_samples.agg(expr("sort_array(collect_set(_mark)) AS _cuts"))
    )
    split_points = split_points.select(struct(*column_keys).alias("_of"), "_cuts")
    values = materialized.select(
        *column_keys, "_block", "_values", "_counts", struct(*column_keys).alias("_of")
    )
    values = values.join(broadcast(split_points), "_of", "left").drop("_of")
    slices = values.mapInArrow(
        partial(_slice_blocks_by_range, key=group_keys, partners=partner_counts),
        build_keyed_schema(_SLICE_SCHEMA),
    )

    ranges = repartition_by_size(slices, total_rows, *column_keys, "_range").groupBy(
        *column_keys, "_range"
    )
    codes = materialized.selectExpr(
        *group_keys, "_block", "_column", "-1 AS _range", "_codes AS _data"
    )
    ranks_and_codes = repartition_by_size(
        ranges.applyInArrow(_rank_range, build_keyed_schema(_RANKS_SCHEMA)).unionByName(
            codes
        ),
        total_rows,
        "_block",
    )
    block_sums = ranks_and_codes.groupBy("_block").applyInArrow(
        lambda block: _sum_block(block, group_keys, len(first_cols), partner_counts),
        build_keyed_schema(_SUMS_SCHEMA),
    )
    totals = (
        F.sum(name).alias(name)
        for name in ("n_rows", "joint", "first_own", "second_own")
    )
    return block_sums.filter("n_rows > 0").groupBy(*key, "first", "second").agg(*totals)
