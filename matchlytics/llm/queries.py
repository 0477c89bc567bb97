"""Queries that run each operator on a full table with standard settings. Long outputs are reported as digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.llm import bpe, packing
from matchlytics.llm.corpus import read_documents, split_words
from matchlytics.llm.jaccard import jaccard_join
from matchlytics.llm.licenses import scan_licenses
from matchlytics.llm.lines import drop_common_lines
from matchlytics.llm.quality import score_quality
from matchlytics.llm.sharding import assign_shards
from matchlytics.llm.substrings import remove_repeated_passages
from matchlytics.llm.vector_search import fixed_point_vectors, top_k

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEPARATOR_ID = 0
SHARDS = 24


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, using five-word shingles at Jaccard threshold 0.8."""
    return jaccard_join(read_documents(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-text license match and a comma-separated list of all detected licenses."""
    matches = scan_licenses(read_documents(spark, data_dir))
    return matches.withColumns(
        {"licenses": F.array_join("licenses", ","), "n_licenses": F.size("licenses")}
    )


def tokenizer_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count under the end-of-word vocabulary, with digests of its ids and decoded text."""
    codec = bpe.Codec(spark, bpe.tokenizer_path(WORD_TOKENIZER), by_word=True)
    return bpe.encode(
        read_documents(spark, data_dir), codec, with_decoded=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 24 row-balanced shards, its checksum, and its size including an 8-byte id."""
    records = read_documents(spark, data_dir).selectExpr(
        "doc_id",
        "source",
        "octet_length(coalesce(text, '')) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(records, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Encode documents with byte-level BPE and split them into pieces that fit a sequence, with checksum ``ids_crc32``."""
    codec = bpe.Codec(
        docs.sparkSession, bpe.tokenizer_path(BYTE_TOKENIZER), by_word=True
    )
    return packing.split_into_pieces(bpe.encode(docs, codec), SEPARATOR_ID).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset of each document piece after packing into 2,048-token training sequences."""
    return packing.pack(
        training_pieces(read_documents(spark, data_dir)).drop("token_ids")
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as repeated 50-word passages, and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.withColumn("kept", split_words("text")).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(concat_ws(' ', kept), 256) AS kept_sha256",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbors by inner product for every hundredth embedding, excluding self-matches."""
    vectors = fixed_point_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_k(vectors.filter("vec_id % 100 = 0"), vectors)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics, whether it passes the quality filter, and its quality score."""
    return score_quality(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality"),
    )


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped lines (shared by five or more documents) and a digest of the remaining text."""
    return drop_common_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )
