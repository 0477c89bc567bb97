"""Corpus pipeline: filter documents, deduplicate lines, documents and passages, then tokenise and pack.

Every stage drops rows with a null id, deduplicates by id, and returns an empty DataFrame for empty
input. All stages except the last preserve the input columns, regardless of their names.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.llm.corpus import read_documents, nest_input_columns
from matchlytics.llm.jaccard import drop_near_copies
from matchlytics.llm.lines import drop_common_lines
from matchlytics.llm.packing import pack
from matchlytics.llm.quality import keep_good_documents
from matchlytics.llm.queries import training_pieces
from matchlytics.llm.substrings import remove_repeated_passages
from matchlytics.session import build_session
from matchlytics.sources import storage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return keep_good_documents(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in five or more documents. No documents are dropped, and null text stays null."""
    return _rewrite_texts(docs, drop_common_lines)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates. Documents with no words are always kept."""
    return drop_near_copies(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document. No documents are dropped, and null text stays null."""
    return _rewrite_texts(docs, remove_repeated_passages)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and packed position. Null or empty text yields only a separator."""
    return pack(training_pieces(docs)).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each to shared scratch storage."""
    return run_with_checkpoints(
        spark, sf_dir, storage.new_scratch_path(spark, "pipeline")
    )


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage to a subdirectory of ``output`` named after the stage.

    A checkpoint only becomes visible once fully written, and stages that already have one are skipped, so
    an interrupted run resumes where it stopped. Use a different ``output`` for different input documents.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        checkpoint_path = f"{output}/{name}"
        if not storage.exists(spark, checkpoint_path):
            with storage.staged(spark, checkpoint_path) as staging_path:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
        docs = spark.read.parquet(checkpoint_path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Build packed training data from documents. Rerun with the same output to resume after the last finished stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        metavar="LOCATION",
        help="the folder that holds documents.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="LOCATION",
        help="a folder for the results of the stages",
    )
    args = parser.parse_args(argv)
    run_with_checkpoints(
        SparkSession.getActiveSession() or build_session("corpus pipeline"),
        args.data,
        args.output,
    )


def _rewrite_texts(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the text and recompute ``n_chars`` if present, leaving other columns unchanged."""
    df = nest_input_columns(docs).select(
        "doc_id", "row.text", F.col("row").withField("text", F.lit("")).alias("rest")
    )
    updated_row = F.col("rest").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", F.length("text").cast("long"))
    return transform(df).select(updated_row.alias("row")).select("row.*")


if __name__ == "__main__":
    main()
