"""Helpers for building and inspecting small synthetic test corpora."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from matchlytics.llm import reference_sql
from tests.support import collect_rows

Texts = dict[int, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "\n\nTwo  words\n",
    "no break ÄÖ ü 😀 \x00 \x1f",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def generate_prose(seed, n_words: int) -> str:
    """Generate text from random words mixed with English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        random_word = "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 9)))
        return (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.3
            else random_word
        )

    return " ".join(generate_word() for _ in range(n_words)) + "."


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def assign_doc_ids(texts: list[str | None], seed: int = 0) -> Texts:
    """Assign each text a unique random id, including negative ids and ids that exceed 32 bits."""
    ids = random.Random(seed).sample(range(-len(texts), len(texts)), len(texts))
    return {
        doc_id * 3_000_000_001: text for doc_id, text in zip(ids, texts, strict=True)
    }


def documents(spark: SparkSession, texts: Texts, n_partitions: int = 3) -> DataFrame:
    table = pa.table(
        {
            "doc_id": pa.array(list(texts), pa.int64()),
            "text": pa.array(list(texts.values()), pa.string()),
        }
    )
    return spark.createDataFrame(table).coalesce(n_partitions)


def load_texts(data_dir: str) -> Texts:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, asserting one row per document."""
    rows = collect_rows(df)
    values_by_id = {
        row["doc_id"]: (
            tuple(row[name] for name in columns) if columns[1:] else row[columns[0]]
        )
        for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def run_reference_sql(statement_name: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        relation = connection.sql(reference_sql.load_statement(statement_name))
        return [
            dict(zip(relation.columns, row, strict=True)) for row in relation.fetchall()
        ]
