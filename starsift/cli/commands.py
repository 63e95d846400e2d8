"""Command registration and shared CLI arguments."""

from argparse import Namespace
from collections.abc import Callable
from datetime import date
from pkgutil import resolve_name
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from starsift.learning.ratings import RatingModel
from starsift.operators.cleaning import Rules
from starsift.operators.enrichment import Enricher, python_model_enricher
from starsift.plans.enrich import load_dictionary_enricher

Argument = tuple[str, dict[str, Any]]
CommandHandler = Callable[[SparkSession, Namespace], None]


class Command(NamedTuple):
    """A CLI command's name, arguments and handler."""

    name: str
    arguments: tuple[Argument, ...]
    run: CommandHandler


class CommandRegistry(list[Command]):
    """The commands registered by one module."""

    def add(self, *arguments: Argument) -> Callable[[CommandHandler], CommandHandler]:
        """Register the decorated function as a command, using its name and docstring."""

        def register(handler: CommandHandler) -> CommandHandler:
            self.append(Command(handler.__name__.replace("_", "-"), arguments, handler))
            return handler

        return register


def argument(name: str, help_text: str, **options: Any) -> Argument:
    """Define a CLI argument. ``options`` are passed to ``ArgumentParser.add_argument``."""
    return name, {"help": help_text, **options}


WAREHOUSE_ARG = argument("warehouse", "folder of the warehouse")
OUTPUT_ARG = argument("output", "folder to write to; it must not exist yet")
TODAY_ARG = argument(
    "--today", "latest plausible date, as yyyy-MM-dd", type=date.fromisoformat
)
ENRICHER_ARGS = (
    argument(
        "model", "folder of the word tables or of a trained model, or module:function"
    ),
    argument(
        "--model-kind",
        "word tables (the default), a model saved by 'train', or a function that loads your own",
        choices=("words", "trained", "python"),
        default="words",
    ),
)


def build_cleaning_rules(args: Namespace) -> Rules:
    """Build the cleaning rules from the parsed ``TODAY_ARG``."""
    return Rules(today=args.today) if args.today else Rules()


def build_enricher(spark: SparkSession, args: Namespace) -> Enricher:
    """Build the enricher from the parsed ``ENRICHER_ARGS``."""
    if args.model_kind == "trained":
        return RatingModel.load(args.model).enrich
    if args.model_kind == "python":
        return python_model_enricher(resolve_name(args.model))
    return load_dictionary_enricher(spark, args.model)
