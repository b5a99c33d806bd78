"""Text sanitization and row key helpers that handle nulls and duplicates and are deterministic across task retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    make_valid_utf8,
    min_by,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

from tickloom.functions.columns import ColumnOrName, column
from tickloom.operators.joins import lookup_join
from tickloom.sources.scratch import written

# Rows with more copies than this are exploded in batches of this size to keep array sizes bounded.
_COPIES_PER_BATCH = 65_536

# The Bloom filter is broadcast, so it is capped at this many 64-bit words. Extra ids only add false positives.
_FILTER_WORDS, _IDS_PER_WORD = 1 << 21, 4


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column(text).cast("string"), lit("")))


def row_key() -> Column:
    """Return a 128-bit hash of a document's id and text. Rows with the same key are considered duplicates."""
    id_and_text = concat(
        coalesce(col("doc_id").cast("string"), lit("")), lit(":"), sanitize_text()
    )
    return unhex(substring(sha2(id_and_text, 256), 1, 32))


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index and an ``is_first`` flag."""
    return (
        df.withColumn(
            "copy", explode(expr(f"sequence(0L, copies - 1, {_COPIES_PER_BATCH})"))
        )
        .withColumn(
            "copy",
            explode(
                expr(f"sequence(copy, least(copy + {_COPIES_PER_BATCH}, copies) - 1)")
            ),
        )
        .withColumn("is_first", col("copy") == 0)
    )


def filter_kept_rows(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return the full rows of ``docs`` marked ``kept`` in ``results_df``, which must contain every ``row_key``.

    A Bloom filter of the ids with a rejected row lets most documents skip the shuffle; only the possible matches are
    joined to the results. If any row in a set of duplicates is rejected, at most one is retained: the one whose other
    columns sort first as JSON.
    """
    any_kept = bool_or("kept").alias("stays")
    all_kept = bool_and("kept").alias("whole")
    rejected_df = written(
        results_df.groupBy("row_key", "doc_id")
        .agg(any_kept, all_kept)
        .filter("NOT whole"),
        "losing",
    )
    flagged_df = with_bloom_filter_flag(
        docs.select(
            "doc_id", row_key().alias("row_key"), struct("*").alias("document")
        ),
        rejected_df,
    )
    candidates_df = flagged_df.filter("is_suspect")
    duplicate_keys_df = rejected_df.filter("stays").select("row_key")
    kept_df = flagged_df.filter("NOT is_suspect").unionByName(
        candidates_df.join(rejected_df.select("row_key"), "row_key", "left_anti")
    )
    if not duplicate_keys_df.isEmpty():
        first_doc = min_by(
            "document", to_json(col("document").dropFields("text"))
        ).alias("document")
        deduplicated_df = (
            lookup_join(candidates_df, duplicate_keys_df, "row_key", "left_semi")
            .groupBy("row_key")
            .agg(first_doc)
        )
        kept_df = kept_df.select(*deduplicated_df.columns).union(deduplicated_df)
    return kept_df.select("document.*")


def with_bloom_filter_flag(
    df: DataFrame, keys_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Add ``is_suspect``, which is true for every integer ``key`` in ``keys_df`` and for a few false positives."""
    num_words = min(keys_df.count() // _IDS_PER_WORD + 1, _FILTER_WORDS)
    word_index = expr(f"pmod(hash(bigint({key})), {num_words})").alias("word")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64(bigint({key})) >> {6 * n} & 63))"
            for n in range(4)
        )
    )
    bloom_filter_df = broadcast(
        written(
            keys_df.groupBy(word_index).agg(bit_or(bitmask).alias("marks")), "filter"
        )
    )
    joined_df = df.select("*", word_index).join(bloom_filter_df, "word", "left")
    return joined_df.select(
        *df.columns,
        bitmask.bitwiseAND(col("marks")).eqNullSafe(bitmask).alias("is_suspect"),
    )
