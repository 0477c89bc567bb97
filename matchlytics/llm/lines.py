"""Line-level deduplication of boilerplate shared by many documents, such as menus, footers and cookie notices."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.corpus import (
    WHITESPACE,
    deduplicate_by_id,
    nest_input_columns,
    select_texts,
)
from matchlytics.operators.keyed import lookup_join
from matchlytics.sources.storage import stored


def drop_common_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Remove common lines from ``text`` and add ``n_lines`` (the original line count) and ``n_dropped``.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line is common if it
    has at least ``min_length`` characters and appears in at least ``min_documents`` documents. It is
    kept only in the document with the largest id. Lines are counted by 128-bit digest, so each text
    is shuffled only once.

    Null or empty text counts as one empty line and is unchanged; text with every line removed becomes
    empty. Rows with a null id are dropped, rows are deduplicated by id, and other columns pass
    through unless an output column overwrites them. Empty input returns an empty result.
    """
    docs = deduplicate_by_id(docs)
    drop_positions = _common_line_positions(
        select_texts(docs), min_documents, min_length
    )
    joined = nest_input_columns(docs, "n_lines", "n_dropped").join(
        drop_positions, "doc_id", "left"
    )
    joined = joined.withColumn(
        "lines", F.split(F.coalesce("row.text", F.lit("")), "\n")
    )
    kept_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), positions), kept -> lines[kept])"
    )
    cleaned_text = F.when(F.isnull("positions"), F.col("row.text")).otherwise(
        F.array_join(kept_lines, "\n")
    )
    return joined.select(
        F.col("row").withField("text", cleaned_text).alias("row"),
        F.expr("bigint(size(lines)) AS n_lines"),
        F.expr("bigint(coalesce(array_size(positions), 0)) AS n_dropped"),
    ).select("row.*", "n_lines", "n_dropped")


def _common_line_positions(
    texts: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the ``positions`` of the lines to drop for each affected document."""
    line_digests = stored(
        texts.select(
            "doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
        .filter(F.length("line") >= min_length)
        .select(
            "doc_id",
            "position",
            F.unhex(F.md5(_ascii_lower(F.col("line")))).alias("digest"),
        )
    )
    common_digests = (
        line_digests.groupBy("digest")
        .agg(
            F.expr("count(DISTINCT doc_id) AS documents"),
            F.expr("max(doc_id) AS keeper"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    duplicate_lines = lookup_join(
        line_digests, common_digests, ["digest"], "inner"
    ).filter("doc_id != keeper")
    return duplicate_lines.groupBy("doc_id").agg(
        F.collect_list("position").alias("positions")
    )


def _ascii_lower(line: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` is much faster than ``translate`` but also changes non-ASCII letters."""
    is_ascii = F.length(line) == F.octet_length(line)
    return F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )
