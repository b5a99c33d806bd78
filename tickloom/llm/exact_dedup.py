"""Exact deduplication based on content-defined chunking, using only Spark SQL functions.

Chunk boundaries depend on the text's bytes, so a passage yields the same chunks regardless of its position. Chunk
hashes are counted first, and a hash that occurs once already identifies its chunk. Only chunks with repeated hashes
are shuffled, after map-side deduplication, to check for hash collisions. Each document is then represented by its
manifest (the ``recipe`` column): the ordered list of its chunk identifiers.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_set,
    count,
    decode,
    explode,
    inline,
    isnull,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    replace,
    row_number,
    sha2,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tickloom.functions.columns import ColumnOrName
from tickloom.llm.groups import with_group_totals
from tickloom.llm.rows import (
    filter_kept_rows,
    explode_copies,
    row_key,
    sanitize_text,
    with_bloom_filter_flag,
)
from tickloom.sources.scratch import written

WHITE_SPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking parameters. A chunk ends at the first anchor after ``smallest`` bytes, or at ``largest`` bytes at most.

    An anchor is a sequence of ``window`` bytes, each of which falls in a fixed pseudo-random half of the byte values
    (a different half per position). This is equivalent to a rolling tabulation hash with one bit per position being
    zero, which happens about once every ``2 ** window`` bytes and can be matched with a regular expression.
    ``hash_bits`` is the width of the chunk hashes; results are exact at any width.
    """

    smallest: int = 1024
    largest: int = 8192
    window: int = 7
    hash_bits: int = 64

    def __post_init__(self) -> None:
        if not (
            0 < self.window <= self.smallest <= self.largest
            and 0 < self.hash_bits <= 64
        ):
            raise ValueError(
                "need 0 < window <= smallest <= largest and 1 to 64 hash bits"
            )

    def chunks(self, text: Column) -> Column:
        """Split the text's UTF-8 bytes into chunks, each represented with one Latin-1 character per byte."""
        anchor_pattern = "".join(
            self._half_of_bytes(position) for position in range(self.window)
        )
        chunk_pattern = f".{{{self.smallest - self.window},{self.largest - self.window}}}?{anchor_pattern}"
        latin1_text = decode(text.cast("binary"), "ISO-8859-1")
        return regexp_extract_all(
            latin1_text, lit(f"(?s){chunk_pattern}|.{{1,{self.largest}}}"), 0
        )

    def hash(self, chunk: ColumnOrName) -> Column:
        return shiftrightunsigned(xxhash64(chunk), 64 - self.hash_bits)

    @staticmethod
    def _half_of_bytes(position: int) -> str:
        # Pick one value from each adjacent pair so that anchors occur in every writing system.
        byte_values = (
            2 * pair + hashlib.sha256(bytes([position, pair])).digest()[0] % 2
            for pair in range(128)
        )
        return "[" + "".join(f"\\x{value:02x}" for value in byte_values) + "]"


def remove_whitespace(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = replace(text, lit(character))
    return text


def build_chunk_manifests(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``row_key``, ``doc_id``, ``n_chars``, ``text_sha256``, ``copies`` and ``recipe`` for each distinct row.

    ``recipe`` is the chunk manifest. It holds the chunk ``hashes`` and, for positions with a hash collision, the
    ``variants`` that disambiguate them. Two manifests are therefore equal if and only if the texts are equal,
    ignoring whitespace.
    """
    texts = docs.select(
        row_key().alias("row_key"),
        col("doc_id").cast("bigint"),
        length(sanitize_text()).alias("n_chars"),
        remove_whitespace(sanitize_text()).alias("text"),
    )
    # Project through a generator so that the normalized text is evaluated once rather than once per reference.
    texts = texts.select(inline(array(struct("*"))))
    hashes = transform(chunking.chunks(col("text")), chunking.hash).alias("hashes")
    rows = texts.select(
        "row_key", "doc_id", "n_chars", sha2("text", 256).alias("text_sha256"), hashes
    )
    hashed = written(
        rows.groupBy(*rows.columns).agg(count("*").alias("copies")), "hashes"
    )
    disambiguated = _with_variants(
        hashed, _get_candidate_duplicate_chunks(docs, hashed, chunking)
    )
    return disambiguated.withColumn("recipe", struct("hashes", "variants")).drop(
        "hashes", "variants"
    )


def _get_candidate_duplicate_chunks(
    docs: DataFrame, hashed: DataFrame, chunking: ChunkingConfig
) -> DataFrame:
    """Return ``row_key``, ``place``, ``chunk`` and ``hash`` for every chunk with a repeated hash.

    The result may include a few Bloom filter false positives.
    """
    hash_counts = hashed.select(explode("hashes").alias("hash")).groupBy("hash").count()
    repeated_hashes = written(
        hash_counts.filter("count > 1").select("hash"), "repeated"
    )
    exploded_chunks = posexplode_outer(
        chunking.chunks(remove_whitespace(sanitize_text()))
    ).alias("place", "chunk")
    chunks = (
        docs.select(row_key().alias("row_key"), "text")
        .select("row_key", exploded_chunks)
        .filter("place IS NOT NULL")
    )
    return with_bloom_filter_flag(
        chunks.withColumn("hash", chunking.hash("chunk")), repeated_hashes, "hash"
    ).filter("is_suspect")


def _with_variants(hashed: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add ``variants`` by comparing chunk contents. It is null unless one of the row's hashes has a collision."""
    distinct_chunks = chunks.select("hash", "chunk").distinct()
    collisions = written(
        distinct_chunks.groupBy("hash").count().filter("count > 1").select("hash"),
        "clashes",
    )
    if collisions.isEmpty():
        return hashed.withColumn(
            "variants", lit(None).cast("array<struct<place: int, variant: int>>")
        )
    colliding_chunks = written(chunks.join(collisions, "hash", "left_semi"), "rivals")
    variant_id = row_number().over(Window.partitionBy("hash").orderBy("chunk"))
    variant_lookup = written(
        colliding_chunks.select("hash", "chunk")
        .distinct()
        .withColumn("variant", variant_id),
        "variants",
    )
    variants = array_sort(collect_set(struct("place", "variant"))).alias("variants")
    return hashed.join(
        colliding_chunks.join(variant_lookup, ["hash", "chunk"])
        .groupBy("row_key")
        .agg(variants),
        "row_key",
        "left",
    )


def find_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` for each row.

    Texts of any length are duplicates if they are identical after removing ASCII whitespace; null is treated as
    empty. Each group keeps the text with the most characters, breaking ties by smallest id, nulls last. Exactly one
    row per group is kept, even if that row is itself duplicated. ``text_sha256`` is the digest of the text without
    whitespace and is informational only. Other columns are ignored, and empty input returns no rows.
    """
    sort_key = struct(
        (-col("n_chars")).alias("shortness"),
        isnull("doc_id").alias("nameless"),
        "doc_id",
        "row_key",
    )
    aggregations = {"best": (F.min, sort_key), "group_size": (F.sum, "copies")}
    grouped = with_group_totals(
        build_chunk_manifests(docs, chunking), "recipe", ["row_key"], aggregations
    )
    return explode_copies(grouped).selectExpr(
        "doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "row_key = best.row_key AND is_first AS kept",
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with all their columns."""
    return filter_kept_rows(docs, find_exact_duplicates(docs, chunking))
