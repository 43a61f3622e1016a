"""Apply a corpus operator to a Parquet table and write the full result as Parquet."""

import argparse
from collections.abc import Sequence
from functools import partial

from clickloom.llm import bpe
from clickloom.llm.chat import expand_replies
from clickloom.llm.embeddings import link_embeddings
from clickloom.llm.jobs import tempered_mix
from clickloom.llm.lines import remove_repeated_lines
from clickloom.llm.quality import apply_quality_rules
from clickloom.llm.secret_scan import find_secrets
from clickloom.llm.simhash import drop_near_duplicates
from clickloom.llm.substrings import remove_repeated_passages
from clickloom.llm.token_counts import count_tokens
from clickloom.session import build_session

OPERATORS = {
    "quality": apply_quality_rules,
    "secrets": find_secrets,
    "lines": remove_repeated_lines,
    "passages": remove_repeated_passages,
    "near-duplicates": drop_near_duplicates,
    "embeddings": link_embeddings,
    "mix": tempered_mix,
    "chat": expand_replies,
}
VOCABULARY_OPERATORS = {
    "encode": bpe.encode,
    "decode": bpe.decode,
    "count": count_tokens,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per operator, using its docstring summary as help text."""
    parser = argparse.ArgumentParser(
        prog="python -m clickloom.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(metavar="OPERATOR", required=True)
    for name, operator in (OPERATORS | VOCABULARY_OPERATORS).items():
        subparser = subparsers.add_parser(name, help=operator.__doc__.splitlines()[0])
        subparser.add_argument("table", help="the Parquet table to read")
        subparser.add_argument(
            "output", help="the folder for the result, which must not exist yet"
        )
        if name in VOCABULARY_OPERATORS:
            subparser.add_argument(
                "--vocabulary", required=True, help="a .tiktoken or .json file"
            )
        subparser.set_defaults(operator=operator)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected operator. Invalid arguments exit with status 2 before Spark starts."""
    args = build_parser().parse_args(argv)
    operator = args.operator
    if "vocabulary" in args:
        operator = partial(operator, vocabulary_path=args.vocabulary)
    spark = build_session("clickloom.llm", settings={"spark.ui.enabled": "false"})
    operator(spark.read.parquet(args.table)).write.parquet(args.output)


if __name__ == "__main__":
    main()
