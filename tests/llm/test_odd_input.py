"""Test all operators and stages with nulls, duplicate rows, column name collisions, large texts and empty input."""

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from matchlytics.llm import bpe, lines, quality, queries
from matchlytics.llm.jaccard import jaccard_join
from matchlytics.llm.licenses import scan_licenses
from matchlytics.llm.packing import pack
from matchlytics.llm.sharding import assign_shards
from matchlytics.llm.substrings import remove_repeated_passages
from tests.llm.corpora import generate_prose
from tests.support import assert_same_rows, get_executed_plan, collect_rows

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
HUGE_TEXT = "\n".join(generate_prose(line, 50) for line in range(1500))
CLEAN_ROWS = [
    (1, generate_prose(1, 80), "en", "web", 1),
    (2, generate_prose(1, 80), None, None, None),
    (3, None, None, "web", None),
    (4, "", "en", "web", 0),
    (5, HUGE_TEXT, "en", "books", 1),
    (6, "x" * 70_000, "en", "books", 1),
]
DIRTY_ROWS = [
    *CLEAN_ROWS,
    *CLEAN_ROWS[:3],
    (1, "A lesser text", "en", "news", 1),
    (None, "No id", "en", "web", 1),
]
CLASHING_NAMES = """
    row rest count lines positions n_lines n_dropped n_removed removed_spans spans cut kept votes n_words component_id
    node digest licenses shard slot rank point token_ids piece start length offset sequence_id _place dotted.name
""".split()


def encode(docs):
    return bpe.encode(
        docs, bpe.Codec(docs.sparkSession, bpe.tokenizer_path(queries.WORD_TOKENIZER))
    )


OPERATORS = {
    "jaccard_join": jaccard_join,
    "scan_licenses": scan_licenses,
    "encode": encode,
    "assign_shards": lambda docs: assign_shards(docs, 4),
    "pack": lambda docs: pack(queries.training_pieces(docs)),
    "remove_repeated_passages": remove_repeated_passages,
    "score_quality": quality.score_quality,
    "drop_common_lines": lines.drop_common_lines,
}
STAGES = {
    name: lambda docs, stage=stage: stage(docs.sparkSession, docs, "")
    for name, stage in corpus_pipeline.STAGES
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Return three Parquet-backed DataFrames: clean, dirty with colliding column names, and empty."""
    dirty_df = spark.createDataFrame(DIRTY_ROWS, SCHEMA).withColumns(
        dict.fromkeys(CLASHING_NAMES, F.lit("own"))
    )
    dfs = [spark.createDataFrame(CLEAN_ROWS, SCHEMA), dirty_df]
    data_dir = tmp_path_factory.mktemp("corpora")
    for i, df in enumerate([*dfs, dfs[0].limit(0)]):
        df.coalesce(2).write.parquet(f"{data_dir}/{i}")
    return [spark.read.parquet(f"{data_dir}/{i}") for i in range(3)]


@pytest.mark.parametrize("name", [*OPERATORS, *STAGES])
def test_dirty_and_clean_input_give_same_result(tables, name):
    clean_df, dirty_df, empty_df = map((OPERATORS | STAGES)[name], tables)
    expected = collect_rows(clean_df)
    actual = collect_rows(dirty_df)
    assert {1, 5} <= {row["doc_id"] for row in expected}
    assert_same_rows(
        [{column: row[column] for column in clean_df.columns} for row in actual],
        expected,
    )
    assert all(
        row[column] == "own"
        for row in actual
        for column in row
        if column not in clean_df.columns
    )
    assert len(set(dirty_df.columns)) == len(dirty_df.columns)
    assert (empty_df.dtypes, empty_df.collect()) == (clean_df.dtypes, [])
    if name in list(STAGES)[:-1]:
        assert dirty_df.dtypes == tables[1].dtypes


@pytest.mark.parametrize(
    "name", ["scan_licenses", "score_quality", "drop_common_lines"]
)
def test_sql_only_operators_use_no_python_udfs(tables, name, monkeypatch):
    for module in (lines, quality):
        monkeypatch.setattr(module, "stored", lambda df: df)
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD", get_executed_plan(OPERATORS[name](tables[0]))
    )


def test_quality_filter_does_not_join_or_shuffle_texts(tables):
    assert not re.search(
        "Join|Exchange", get_executed_plan(quality.keep_good_documents(tables[0]))
    )


def test_quality_filter_preserves_null_type_column(tables):
    filtered_df = quality.keep_good_documents(
        tables[0].where("doc_id = 1").withColumn("note", F.lit(None))
    )
    assert [(row.doc_id, row.note) for row in filtered_df.collect()] == [(1, None)]
