"""Document DataFrame helpers shared by the corpus operators."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.operators.keyed import first_per_key, get_shuffle_partitions

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop null ids and deduplicate by id, keeping the row whose ``content`` column has the maximum value.

    The duplicate check reads only the id column. Full rows are shuffled only if duplicates exist.
    """
    valid_rows = df.filter(F.col(id_column).isNotNull())
    if valid_rows.groupBy(id_column).count().filter("count > 1").isEmpty():
        return valid_rows
    nested_rows = valid_rows.select(id_column, F.struct("*").alias("row"))
    return first_per_key(
        nested_rows, [id_column], [F.col("row")[content].desc(), F.to_json("row")]
    ).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select and cast ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def nest_input_columns(docs: DataFrame, *result_columns: str) -> DataFrame:
    """Return ``doc_id`` and a ``row`` struct of all input columns except ``result_columns``.

    Nesting prevents name collisions between input columns and intermediate columns.
    """
    return docs.drop(*result_columns).select("doc_id", F.struct("*").alias("row"))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def bucket_count(texts: DataFrame, bytes_per_bucket: int) -> int:
    """Return the number of hash buckets needed to average at most ``bytes_per_bucket`` of text each.

    The count is rounded up to a multiple of the shuffle partition count so buckets divide evenly across tasks.
    """
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    return n_partitions * math.ceil(text_bytes / bytes_per_bucket / n_partitions)
