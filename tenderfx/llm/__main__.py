"""CLI that applies one corpus operator to a Parquet table and writes its full output."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tenderfx.llm import pseudonyms, quality, sentence_pieces, warc
from tenderfx.llm.decontamination import find_leaks
from tenderfx.llm.embedding_dedup import near_duplicate_vectors
from tenderfx.llm.jaccard_join import near_duplicate_groups
from tenderfx.llm.line_dedup import drop_shared_lines
from tenderfx.llm.suffix_dedup import remove_repeats
from tenderfx.llm.token_counts import count_tokens
from tenderfx.session import build_session
from tenderfx.sources.storage import scratch_scope
from tenderfx.sources.tables import write_table


def _fit_and_score(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit quality rules to the labels, print them, and add ``score``."""
    model = quality.fit_quality_model(documents, labels)
    print(model)
    return quality.score_quality(documents, model)


# Maps each command to its operator and the CLI option that supplies the operator's second argument.
OPERATORS = {
    "remove-repeats": (remove_repeats, None),
    "drop-shared-lines": (drop_shared_lines, None),
    "group-documents": (near_duplicate_groups, None),
    "group-vectors": (near_duplicate_vectors, None),
    "find-leaks": (find_leaks, "benchmark"),
    "score-quality": (_fit_and_score, "labels"),
    "count-tokens": (count_tokens, "tokenizer"),
    "encode": (sentence_pieces.encode_pieces, "tokenizer"),
    "decode": (sentence_pieces.decode_pieces, "tokenizer"),
    "pseudonymize": (pseudonyms.pseudonymize, "secret-file"),
    "restore": (pseudonyms.restore, "secret-file"),
    "write-warc": (warc.write_pages, None),
    "read-warc": (warc.read_chunks, None),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tenderfx.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (operator, option) in OPERATORS.items():
        subparser = subparsers.add_parser(name, help=operator.__doc__.splitlines()[0])
        subparser.add_argument(
            "input", help="a Parquet table, or the folder of archives to read"
        )
        subparser.add_argument("output", help="where to write")
        if option:
            subparser.add_argument(
                f"--{option}", dest="second", metavar="PATH", required=True
            )
    return parser


@scratch_scope()
def _run(spark: SparkSession, args: Namespace) -> None:
    operator, option = OPERATORS[args.command]
    if operator is warc.write_pages:
        warc.write_pages(spark.read.parquet(args.input), args.output)
    elif operator is warc.read_chunks:
        write_table(warc.read_chunks(spark, args.input), args.output)
    else:
        readers = {
            "tokenizer": str,
            "secret-file": lambda path: Path(path).read_text().strip(),
        }
        extra_args = (
            [readers.get(option, spark.read.parquet)(args.second)] if option else []
        )
        write_table(operator(spark.read.parquet(args.input), *extra_args), args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    _run(SparkSession.getActiveSession() or build_session(), args)


if __name__ == "__main__":
    main()
