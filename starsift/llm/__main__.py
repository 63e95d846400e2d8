"""Run a corpus operator from Parquet to Parquet: ``python -m starsift.llm COMMAND --help``."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starsift.cli.commands import OUTPUT_ARG, CommandRegistry, argument
from starsift.llm import (
    decontamination,
    exact_dedup,
    jaccard,
    language_id,
    licenses,
    lm_scoring,
    packing,
    sharding,
    suffix_dedup,
    toxicity,
)
from starsift.session import create_session

COMMANDS = CommandRegistry()

DOCS_ARG = argument("docs", "Parquet with doc_id and text")
MAX_ROWS_ARG = argument(
    "--max-rows", "the most labelled rows to learn from", type=int, default=20_000
)


@COMMANDS.add(DOCS_ARG, OUTPUT_ARG)
def scan_licenses(spark: SparkSession, args: Namespace) -> None:
    """List the licenses declared in each document."""
    licenses.scan_licenses(spark.read.parquet(args.docs)).write.parquet(args.output)


@COMMANDS.add(
    DOCS_ARG,
    argument("labels", "Parquet with doc_id and toxic"),
    OUTPUT_ARG,
    MAX_ROWS_ARG,
)
def score_toxicity(spark: SparkSession, args: Namespace) -> None:
    """Train a toxicity classifier on the labelled documents and score every document."""
    docs = spark.read.parquet(args.docs)
    model = toxicity.train_toxicity(
        docs, spark.read.parquet(args.labels), args.max_rows
    )
    toxicity.score_toxicity(docs, model).write.parquet(args.output)


@COMMANDS.add(
    DOCS_ARG,
    argument("examples", "Parquet with doc_id, text and lang"),
    OUTPUT_ARG,
    MAX_ROWS_ARG,
)
def identify_languages(spark: SparkSession, args: Namespace) -> None:
    """Train a language classifier on the examples and predict each document's language."""
    model = language_id.train_languages(
        spark.read.parquet(args.examples), args.max_rows
    )
    language_id.identify_languages(spark.read.parquet(args.docs), model).write.parquet(
        args.output
    )


@COMMANDS.add(
    DOCS_ARG, argument("examples", "Parquet with the texts to learn from"), OUTPUT_ARG
)
def score_fluency(spark: SparkSession, args: Namespace) -> None:
    """Train a language model on the examples and compute each document's perplexity."""
    model = lm_scoring.train_corpus_model(spark.read.parquet(args.examples))
    lm_scoring.score_texts(spark.read.parquet(args.docs), model).write.parquet(
        args.output
    )


@COMMANDS.add(DOCS_ARG, OUTPUT_ARG)
def drop_copies(spark: SparkSession, args: Namespace) -> None:
    """Drop exact duplicates, ignoring whitespace differences and keeping the first document."""
    exact_dedup.drop_exact_duplicates(spark.read.parquet(args.docs)).write.parquet(
        args.output
    )


@COMMANDS.add(
    DOCS_ARG,
    OUTPUT_ARG,
    argument("--words", "words per shingle", type=int, default=5),
    argument("--percent", "the least Jaccard similarity", type=int, default=80),
)
def drop_near_copies(spark: SparkSession, args: Namespace) -> None:
    """Drop near-duplicates, keeping the first document in each cluster."""
    deduplicated = jaccard.drop_near_copies(
        spark.read.parquet(args.docs), args.words, args.percent
    )
    deduplicated.write.parquet(args.output)


@COMMANDS.add(
    DOCS_ARG,
    OUTPUT_ARG,
    argument("--bytes", "the shortest repeat", type=int, default=100),
)
def cut_repeats(spark: SparkSession, args: Namespace) -> None:
    """Remove long duplicate substrings from the texts, keeping the first occurrence."""
    deduplicated = suffix_dedup.remove_repeats(
        spark.read.parquet(args.docs), args.bytes
    )
    deduplicated.drop("kept").write.parquet(args.output)


@COMMANDS.add(
    DOCS_ARG, argument("benchmark", "Parquet with item_id and text"), OUTPUT_ARG
)
def decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Drop documents that contain a benchmark item."""
    docs, benchmark = map(spark.read.parquet, (args.docs, args.benchmark))
    decontamination.drop_contaminated(docs, benchmark).write.parquet(args.output)


@COMMANDS.add(
    DOCS_ARG,
    argument("tokenizer", "JSON file of the tokenizers library"),
    argument("end_id", "the token that ends a document", type=int),
    OUTPUT_ARG,
)
def pack(spark: SparkSession, args: Namespace) -> None:
    """Write training sequences of 1,024, 2,048 and 4,096 tokens, grouped into steps."""
    chunks = packing.pack_documents(
        spark.read.parquet(args.docs), args.tokenizer, args.end_id
    )
    packing.assemble_sequences(chunks).write.parquet(args.output)


@COMMANDS.add(DOCS_ARG, argument("shards", "their number", type=int), OUTPUT_ARG)
def shard(spark: SparkSession, args: Namespace) -> None:
    """Write the documents to shard directories whose row counts differ by at most one."""
    sharded = sharding.assign_shards(spark.read.parquet(args.docs), args.shards)
    sharding.write_shards(sharded, args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = ArgumentParser(prog="python -m starsift.llm")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, arguments, handler in COMMANDS:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, options in arguments:
            subparser.add_argument(flag, **options)
    args = parser.parse_args(argv)
    args.run(create_session(), args)


if __name__ == "__main__":
    main()
