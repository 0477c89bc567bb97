"""Command-line interface for the corpus operators: ``python -m matchlytics.llm``."""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchlytics.llm import bpe, packing
from matchlytics.llm.jaccard import drop_near_copies, jaccard_join
from matchlytics.llm.licenses import (
    license_catalog,
    read_license_catalog,
    scan_licenses,
)
from matchlytics.llm.lines import drop_common_lines
from matchlytics.llm.quality import keep_good_documents, score_quality
from matchlytics.llm.sharding import assign_shards, write_shards
from matchlytics.llm.substrings import remove_repeated_passages
from matchlytics.llm.token_files import count_tokens
from matchlytics.llm.vector_search import fixed_point_vectors, top_k
from matchlytics.session import build_session

OPTIONS = {
    "documents": {
        "required": True,
        "metavar": "LOCATION",
        "help": "a Parquet table with doc_id and text",
    },
    "encoded": {
        "required": True,
        "metavar": "LOCATION",
        "help": "a Parquet table with token_ids",
    },
    "embeddings": {
        "required": True,
        "metavar": "LOCATION",
        "help": "a Parquet table with vec_id and embedding",
    },
    "queries": {
        "required": True,
        "metavar": "LOCATION",
        "help": "a table like the embeddings",
    },
    "token-files": {
        "required": True,
        "metavar": "LOCATION",
        "nargs": "+",
        "help": "files, folders or patterns",
    },
    "output": {
        "required": True,
        "metavar": "LOCATION",
        "help": "a new folder for the result, as Parquet",
    },
    "licenses": {
        "metavar": "LOCATION",
        "help": "a folder of licence texts to know beside the built-in ones",
    },
    "tokenizer": {
        "required": True,
        "metavar": "FILE",
        "help": "a JSON file of the tokenizers library",
    },
    "by-word": {
        "action": "store_true",
        "help": "faster, for vocabularies that split text as GPT-2 or CLIP does",
    },
    "separator": {
        "required": True,
        "type": int,
        "metavar": "ID",
        "help": "the token that ends a document",
    },
    "sequence-tokens": {
        "type": int,
        "default": packing.SEQUENCE_TOKENS,
        "metavar": "N",
    },
    "token-bytes": {
        "type": int,
        "choices": (2, 4),
        "default": 2,
        "help": "the width of a little-endian id",
    },
    "shards": {"required": True, "type": int, "metavar": "N"},
    "seed": {"type": int, "default": 0},
    "top": {"type": int, "default": 10, "metavar": "K"},
}


def _run_operator(
    operator: Callable[[DataFrame], DataFrame],
    spark: SparkSession,
    given: argparse.Namespace,
) -> None:
    operator(spark.read.parquet(given.documents)).write.parquet(given.output)


def _run_scan_licenses(spark: SparkSession, given: argparse.Namespace) -> None:
    catalog = license_catalog(spark)
    if given.licenses:
        catalog = catalog.unionByName(read_license_catalog(spark, given.licenses))
    scan_licenses(spark.read.parquet(given.documents), catalog).write.parquet(
        given.output
    )


def _encode_documents(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return bpe.encode(
        spark.read.parquet(given.documents),
        bpe.Codec(spark, given.tokenizer, given.by_word),
    )


def _run_encode(spark: SparkSession, given: argparse.Namespace) -> None:
    _encode_documents(spark, given).write.parquet(given.output)


def _run_decode(spark: SparkSession, given: argparse.Namespace) -> None:
    decoded = bpe.decode(
        spark.read.parquet(given.encoded), bpe.Codec(spark, given.tokenizer)
    )
    decoded.drop("token_ids").write.parquet(given.output)


def _run_pack(spark: SparkSession, given: argparse.Namespace) -> None:
    chunks = packing.split_into_pieces(
        _encode_documents(spark, given), given.separator, given.sequence_tokens
    )
    packing.assemble_sequences(
        packing.pack(chunks, given.sequence_tokens)
    ).write.parquet(given.output)


def _run_shard(spark: SparkSession, given: argparse.Namespace) -> None:
    write_shards(
        assign_shards(
            spark.read.parquet(given.documents), given.shards, seed=given.seed
        ),
        given.output,
    )


def _run_count_tokens(spark: SparkSession, given: argparse.Namespace) -> None:
    count_tokens(
        spark, given.token_files, given.separator, f"<u{given.token_bytes}"
    ).write.parquet(given.output)


def _run_search(spark: SparkSession, given: argparse.Namespace) -> None:
    queries, vectors = (
        fixed_point_vectors(spark.read.parquet(path))
        for path in (given.queries, given.embeddings)
    )
    top_k(queries, vectors, given.top).write.parquet(given.output)


# Command name -> (handler, options other than --output, output description for the help text).
COMMANDS = {
    "score-quality": (
        partial(_run_operator, score_quality),
        "documents",
        "each document's votes and quality",
    ),
    "keep-good-documents": (
        partial(_run_operator, keep_good_documents),
        "documents",
        "the documents of good quality",
    ),
    "scan-licenses": (
        _run_scan_licenses,
        "documents licenses",
        "each document's licences",
    ),
    "drop-common-lines": (
        partial(_run_operator, drop_common_lines),
        "documents",
        "texts without common lines",
    ),
    "jaccard-join": (
        partial(_run_operator, jaccard_join),
        "documents",
        "each document's group of near copies",
    ),
    "drop-near-copies": (
        partial(_run_operator, drop_near_copies),
        "documents",
        "one document of each such group",
    ),
    "remove-repeated-passages": (
        partial(_run_operator, remove_repeated_passages),
        "documents",
        "texts without repeats",
    ),
    "encode": (_run_encode, "documents tokenizer by-word", "each document's token ids"),
    "decode": (_run_decode, "encoded tokenizer", "the text of token ids"),
    "pack": (
        _run_pack,
        "documents tokenizer by-word separator sequence-tokens",
        "training sequences",
    ),
    "shard": (
        _run_shard,
        "documents shards seed",
        "shards that each match the mixture of sources",
    ),
    "count-tokens": (
        _run_count_tokens,
        "token-files separator token-bytes",
        "document lengths in flat token files",
    ),
    "search": (
        _run_search,
        "embeddings queries top",
        "each query's highest inner products",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Apply one corpus operator and write its result."""
    parser = argparse.ArgumentParser(
        prog="python -m matchlytics.llm", description=main.__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options, output_description) in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=f"write {output_description}")
        subparser.set_defaults(action=handler)
        for option in (*options.split(), "output"):
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)
    args.action(
        SparkSession.getActiveSession() or build_session(f"matchlytics {args.command}"),
        args,
    )


if __name__ == "__main__":
    main()
