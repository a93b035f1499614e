"""Prepare a corpus from the command line."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tabletrace.llm import queries
from tabletrace.llm.packing import assemble_sequences, pack_documents
from tabletrace.llm.resharding import reshard
from tabletrace.llm.shard_layout import load_layout, build_table_layout
from tabletrace.llm.token_ids import TextEncoder, with_token_ids
from tabletrace.llm.token_store import FileSettings, write_token_store
from tabletrace.session import build_session

_REPORTS = {
    query.__name__: query
    for query in (
        queries.compression_quality,
        queries.page_main_text,
        queries.document_languages,
        queries.embedding_duplicates,
        queries.similar_documents,
        queries.byte_bpe_round_trip,
        queries.url_verdicts,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the subcommand, creating a Spark session if none is given."""
    parser = argparse.ArgumentParser(
        prog="python -m tabletrace.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True)
    report_cmd, pack_cmd, store_cmd, reshard_cmd = (
        subparsers.add_parser(
            handler.__name__.strip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        for handler in (_report, _pack, _store, _reshard)
    )
    report_cmd.add_argument("name", choices=_REPORTS)
    for command, handler in (
        (report_cmd, _report),
        (pack_cmd, _pack),
        (store_cmd, _store),
        (reshard_cmd, _reshard),
    ):
        command.set_defaults(run=handler)
        command.add_argument("input")
        command.add_argument("output", help="a new folder")
    for command in (pack_cmd, store_cmd):
        command.add_argument(
            "--tokenizer", required=True, help="a file of the tokenizers library"
        )
        command.add_argument("--end-id", type=int, default=queries.END_ID)
    pack_cmd.add_argument("--length", type=int, default=queries.SEQUENCE_LENGTH)
    store_cmd.add_argument("--plane-bits", type=int, default=FileSettings.plane_bits)
    reshard_cmd.add_argument("--shards", type=int, required=True)
    reshard_cmd.add_argument(
        "--plain", action="store_true", help="the input is a plain Parquet table"
    )

    options = parser.parse_args(argv)
    options.run(spark or build_session("tabletrace corpus"), options)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply an operator to the tables in a folder, and write its result as Parquet."""
    _REPORTS[options.name](spark, options.input).write.parquet(options.output)


def _pack(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a table of documents as packed training sequences."""
    encoder = TextEncoder(spark, options.tokenizer, options.end_id)
    tokenised_df = with_token_ids(spark.read.parquet(options.input), encoder)
    packed_df = pack_documents(tokenised_df, options.length, keep_ids=True)
    assemble_sequences(packed_df).write.parquet(options.output)


def _store(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a table of documents as files of token planes."""
    encoder = TextEncoder(spark, options.tokenizer, options.end_id)
    documents = spark.read.parquet(options.input)
    write_token_store(
        documents, encoder, options.output, FileSettings(options.plane_bits)
    )


def _reshard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn a layout of documents into shards with equal amounts of text."""
    if options.plain:
        source_layout = build_table_layout(spark, options.input, options.shards)
    else:
        source_layout = load_layout(spark, options.input)
    result = reshard(
        spark,
        source_layout,
        [1] * options.shards,
        F.expr(queries.DOCUMENT_SIZE_SQL),
        options.output,
    )
    print(f"Moved {sum(transfer.n_bytes for transfer in result.transfers):,} bytes.")


if __name__ == "__main__":
    main()
