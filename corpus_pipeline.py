"""Filter, deduplicate and pack raw documents into training sequences.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the shared directory and
read back, so losing an executor only reruns tasks of the current stage. Every stage except the last passes retained
rows through unchanged, including any extra columns. All stages process full texts without truncation and support
any number of language tags.

    python corpus_pipeline.py DATA OUTPUT
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.exact_dedup import drop_exact_duplicates
from tickloom.llm.language import LanguageModel, filter_by_language
from tickloom.llm.near_dedup import drop_near_duplicates
from tickloom.llm.packing import pack, sequences
from tickloom.llm.quality import keep_good, fit_reference_profiles
from tickloom.llm.queries import packing_plan, read_corpus, training_pieces
from tickloom.session import build_session
from tickloom.sources.scratch import built, workspace


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short or repetitive, or whose character and word usage matches no language profile.

    Each row is evaluated independently of its id and language tag, so duplicate rows are all kept or all dropped.
    """
    return keep_good(docs, fit_reference_profiles(docs))


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that cannot be confidently classified as one of the languages tagged in the corpus.

    Prediction ignores the document's own tag, which may be null. If no document is tagged, all rows are kept.
    """
    model = LanguageModel.fit(docs)
    return filter_by_language(docs, model) if model else docs


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Null texts are treated as empty and null ids sort last. Identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Rows with no words or a null id never match and are kept. Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 2048 tokens. A null text becomes a single EOS token."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("best_fit_packing", best_fit_packing),
]


def _apply_stages(
    spark: SparkSession, sf_dir: str, stages: list[tuple[str, Callable]]
) -> DataFrame:
    docs = read_corpus(spark, sf_dir)
    for name, stage in stages:
        docs = built(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty packing plan."""
    return _apply_stages(spark, sf_dir, STAGES)


def write_training_set(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Write the filtered ``documents`` and their packed token ``sequences`` as two new tables in ``output_dir``."""
    with workspace(spark):
        filtered_docs = _apply_stages(spark, sf_dir, STAGES[:-1])
        filtered_docs.write.parquet(f"{output_dir}/documents.parquet")
        sequences(pack(training_pieces(filtered_docs))).write.parquet(
            f"{output_dir}/sequences.parquet"
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="new folder for the kept documents and their token sequences"
    )
    options = parser.parse_args()
    write_training_set(build_session(), options.data, options.output)
