"""License detection by matching digests of normalized text."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.llm.corpus import deduplicate_by_id, select_texts
from matchlytics.llm.license_texts import iter_license_texts

MAX_BROADCAST_LICENSES = 100_000

# Equivalent spellings and symbols from the SPDX matching guidelines, mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https:": "http:",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# These patterns expect lowercase text. A line may start with comment markers or other decoration.
_LINE_START = r"(?m)^[^\p{L}\p{N}\v©]*"
_COPYRIGHT_LINE = (
    _LINE_START + r"(?:copyright:?\h*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\h*\d{4}).*"
)
_CLAUSE_END = r"[.:;](?<=\p{L}{2}.)\h+\(?"
_LIST_MARKER = (
    f"(?:{_LINE_START}|{_CLAUSE_END})" + r"(?:\d{1,2}|[a-i]|[ivx]{2,4})[.)](?=\s+\S)"
)
_RESERVED_LINE = r"(?m)^allrightsreserved\n(?=\n*.)"
_TITLE_LINE = r"\A\n*.{0,40}license.{0,12}\n\n(?=\n*.)"


def license_catalog(
    spark: SparkSession, licenses: Iterable[tuple[str, str]] | None = None
) -> DataFrame:
    """Build a DataFrame of ``license_id`` and ``text``, defaulting to the built-in licenses and notices."""
    entries = [
        {"license_id": license_id, "text": text}
        for license_id, text in (iter_license_texts() if licenses is None else licenses)
    ]
    parsed = F.from_json(
        F.lit(json.dumps(entries)), "ARRAY<STRUCT<license_id: STRING, text: STRING>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))


def read_license_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Read a catalog from a directory of text files, such as the SPDX list. Ids are file names without ``.txt``."""
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    files = spark.read.text(catalog_dir, wholetext=True)
    return files.select(
        F.regexp_replace(file_name, r"\.txt$", "").alias("license_id"),
        F.col("value").alias("text"),
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return each document's ``canonical_sha256``, full-text match ``license_id`` and all matched ``licenses``.

    Normalization lowercases the text, standardizes spellings, and strips punctuation, whitespace,
    list markers, copyright lines and the title. The digest of the result is looked up in ``catalog``,
    which has the schema of :func:`license_catalog`. Each complete line is also looked up, to detect
    notices embedded in other text; ``licenses`` is the sorted list of both kinds of match. Matching
    is exact, so one changed word prevents a match. If several licenses have the same text,
    ``license_id`` is the lowest of their ids.

    Null or empty text matches nothing. Rows with a null id are dropped, rows are deduplicated by id,
    and other columns are ignored. Empty input returns an empty result.
    """
    catalog_digests = _catalog_digests(
        license_catalog(docs.sparkSession) if catalog is None else catalog
    )
    normalized = deduplicate_by_id(select_texts(docs)).select(
        "doc_id", _normalize_lines(F.col("text")).alias("lines")
    )
    full_text_and_lines = F.concat(
        F.array(_join_normalized_lines(F.col("lines"))), F.split("lines", "\n")
    )
    candidates = normalized.select(
        "doc_id", F.posexplode_outer(full_text_and_lines).alias("position", "unit")
    )
    digests = candidates.selectExpr(
        "doc_id", "position = 0 AS is_whole", "sha2(unit, 256) AS digest"
    )
    matches = digests.join(catalog_digests, "digest", "left").filter(
        "is_whole OR license_id IS NOT NULL"
    )
    return matches.groupBy("doc_id").agg(
        F.expr("min(IF(is_whole, digest, NULL)) AS canonical_sha256"),
        F.expr("min(IF(is_whole, license_id, NULL)) AS license_id"),
        F.expr("sort_array(collect_set(license_id)) AS licenses"),
    )


def _catalog_digests(catalog: DataFrame) -> DataFrame:
    normalized = catalog.select(
        "license_id",
        _join_normalized_lines(_normalize_lines(F.col("text"))).alias("text"),
    )
    digests = normalized.filter("text != ''").selectExpr(
        "sha2(text, 256) AS digest", "license_id"
    )
    return (
        F.broadcast(digests) if catalog.count() <= MAX_BROADCAST_LICENSES else digests
    )


def _normalize_lines(text: Column) -> Column:
    """Normalize text to lowercase letters and digits with canonical spellings, preserving newlines."""
    text = F.regexp_replace(F.lower(text), f"{_COPYRIGHT_LINE}|{_LIST_MARKER}", "")
    text = F.regexp_replace(text, r"copyright[^\p{L}\p{N}]+owner", "copyright holder")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(F.replace(text, F.lit(" ")), r"[^\p{L}\p{N}\n]+", "")


def _join_normalized_lines(lines: Column) -> Column:
    """Concatenate normalized lines, dropping the title and a copyright notice's "All rights reserved" line."""
    return F.replace(
        F.regexp_replace(F.regexp_replace(lines, _RESERVED_LINE, ""), _TITLE_LINE, ""),
        F.lit("\n"),
    )
