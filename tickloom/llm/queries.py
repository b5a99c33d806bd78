"""Predefined corpus queries. Each applies one operator to a whole table and reports on every row.

Large results such as token ids are reduced to counts and digests, which is enough to audit a run or compare two runs.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tickloom.llm.batches import offsets_of
from tickloom.llm.byte_bpe import ByteBpe
from tickloom.llm.chat import build_chat_windows
from tickloom.llm.chat_template import ChatTemplate
from tickloom.llm.collocations import score_collocations, rank_top_collocations
from tickloom.llm.cross_entropy import ModelPair, mark_targets
from tickloom.llm.exact_dedup import find_exact_duplicates
from tickloom.llm.language import LanguageModel, identify_languages
from tickloom.llm.licenses import scan_licenses
from tickloom.llm.near_dedup import find_near_duplicates
from tickloom.llm.packing import tokenize_into_pieces, pack
from tickloom.llm.quality import assess_quality, fit_reference_profiles
from tickloom.llm.secret_scan import BASE_RULES, scan_secrets
from tickloom.llm.token_files import TokenFiles
from tickloom.llm.tokens import resolve_tokenizer_path
from tickloom.sources.scratch import new_scratch_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with digests of its token ids and of the decoded bytes."""
    codec = ByteBpe(spark, resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    return codec.encode(read_corpus(spark, data_dir), and_decode=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes.

    A span's score is the fraction of its template that it covers, weighted by span length: 0.2 for a two-word name and
    nearly 1 for a full notice. A document's ``score`` is the maximum over its spans.
    """
    matches_df = scan_licenses(read_corpus(spark, data_dir)).withColumn(
        "base", expr("filter(spans, span -> span.base)")
    )
    return matches_df.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(spans.label)), ',') AS labels",
        "nvl(array_max(transform(spans, s -> s.coverage * (s.end - s.start) / (s.end - s.start + 8))), 0D) AS score",
    )


def cross_entropy_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document's similarity to those labeled high quality, relative to the corpus. Lower is more similar."""
    docs = read_corpus(spark, data_dir)
    targets_df = read_corpus(spark, data_dir, "labels").filter("quality = 1")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return ModelPair.fit(
        mark_targets(docs, targets_df), "is_target", tokenizer_path, cross_fit=True
    ).score(docs)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base counts, its distances from the nearest language profile, and whether it is kept."""
    docs = read_corpus(spark, data_dir)
    return assess_quality(docs, fit_reference_profiles(docs))


def chat_round_trip(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, parse the windows back, and return digests of each conversation's turns and loss text.

    Spark's SHA-256 needs its input as a single value. Unlike formatting, this step therefore collects a conversation's
    turns into one row and its loss text into another.
    """
    parsed_turns = template.turns(col("text"))
    new_turns = F.filter(parsed_turns, lambda _, index: index >= col("n_repeated"))
    windows_df = build_chat_windows(turns_df, template=template).select(
        "conv_id",
        "position",
        transform(
            new_turns,
            lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
        ).alias("turns"),
        array_join(template.targets(col("text"), col("loss_spans")), "").alias("loss"),
        length("text").alias("chars"),
    )
    unpivot_sql = "stack(2, false, array_join(turns, ''), size(turns), true, loss, length(loss)) AS (is_loss, part, size)"
    digests_df = (
        windows_df.selectExpr("conv_id", "position", "chars", unpivot_sql)
        .groupBy("conv_id", "is_loss")
        .agg(
            expr(
                "sha2(array_join(sort_array(collect_list(struct(position, part))).part, ''), 256) AS digest"
            ),
            *map(
                expr,
                ("sum(size) AS size", "sum(chars) AS chars", "count(*) AS windows"),
            ),
        )
    )
    return digests_df.groupBy("conv_id").agg(
        expr("min_by(size, is_loss) AS n_turns"),
        expr("min_by(digest, is_loss) AS turns_sha256"),
        expr("max_by(size, is_loss) AS loss_chars"),
        expr("max_by(digest, is_loss) AS loss_sha256"),
        expr("max(chars) AS formatted_chars"),
        expr("max(windows) AS n_windows"),
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and the checksum of its token ids."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    files = TokenFiles.write(
        read_corpus(spark, data_dir),
        new_scratch_path(spark, "tokens"),
        tokenizer_path,
        end_id=1,
    )
    return files.documents().select(
        "doc_id", "start", "n_tokens", _crc32(col("ids")).alias("ids_crc32")
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize each document, append end token id 0, and split the result into pieces of at most 2048 tokens."""
    return tokenize_into_pieces(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id=0
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences, with the checksum of its token ids."""
    return pack(
        training_pieces(docs, tokenizer_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packing plan for the whole corpus."""
    return packing_plan(read_corpus(spark, data_dir), tokenizer_dir)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_corpus(spark, data_dir)).drop("row_key")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its connected component of near duplicates."""
    return find_near_duplicates(read_corpus(spark, data_dir)).drop("row_key")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training to measure accuracy."""
    docs = read_corpus(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions_df = identify_languages(docs, LanguageModel.fit(docs.filter(~held_out)))
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end`` spans, with counts and a digest for the base rules."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2000 highest-scoring collocations of two to four words for each language."""
    return rank_top_collocations(score_collocations(read_corpus(spark, data_dir)))


def _crc32(ids: Column) -> Column:
    @arrow_udf("bigint")
    def checksum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = batch.flatten().to_numpy().astype("<i4", copy=False)
            ids_per_row = np.split(
                values, offsets_of(batch.value_lengths().to_numpy())[1:-1]
            )
            yield pa.array(map(zlib.crc32, ids_per_row), pa.int64())

    return checksum(ids)
