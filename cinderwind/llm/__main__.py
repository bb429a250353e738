"""Run a ready-made corpus job over a folder of documents and labels, or write the documents out as shards."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from cinderwind.llm.jobs import JOBS, N_SHARDS, load_documents
from cinderwind.llm.sharding import write_shards
from cinderwind.llm.token_shards import write_token_shards
from cinderwind.session import build_session
from cinderwind.workspace import temporary_scratch


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = build_session(f"cinderwind {args.command}")
    with temporary_scratch(spark):
        args.run(spark, args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m cinderwind.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(
        name: str, help_text: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "data", help="the folder with documents.parquet and labels.parquet"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(run=handler)
        return subparser

    for name, job in JOBS.items():
        add_command(name, job.__doc__, _write_result)
    tokens_parser = add_command(
        "write_tokens",
        "Write the token ids as searchable wavelet-matrix files.",
        _write_tokens,
    )
    tokens_parser.add_argument(
        "--tokenizer",
        help="a byte-level BPE vocabulary; by default the one in $TOKENIZER_DIR",
    )
    tokens_parser.add_argument(
        "--end-id", type=int, default=0, help="the id that ends each document"
    )
    shards_parser = add_command(
        "write_shards",
        "Write the documents, shuffled, into shards of equal length.",
        _write_shards,
    )
    shards_parser.add_argument(
        "--shards", type=int, default=N_SHARDS, help="how many shards to make"
    )
    shards_parser.add_argument(
        "--seed", type=int, default=0, help="each seed gives another order"
    )
    return parser


def _write_result(spark: SparkSession, args: Namespace) -> None:
    JOBS[args.command](spark, args.data).write.parquet(args.output)


def _write_tokens(spark: SparkSession, args: Namespace) -> None:
    write_token_shards(
        load_documents(spark, args.data), args.output, args.tokenizer, args.end_id
    )


def _write_shards(spark: SparkSession, args: Namespace) -> None:
    write_shards(load_documents(spark, args.data), args.output, args.shards, args.seed)


if __name__ == "__main__":
    main()
