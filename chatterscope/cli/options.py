"""Command registration and shared CLI options."""

from __future__ import annotations

from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chatterscope.functions.text import DEFAULT_BUCKETS
from chatterscope.jobs.trends import TrendSettings
from chatterscope.models import DECAY_UNITS, ClusterModel, UpdateRule
from chatterscope.operators.kmeans import init_random_model
from chatterscope.sources import lexicons
from chatterscope.sources.messages import RECORD_FORMATS
from chatterscope.sources.model_files import load_clusters, load_topics

Option = tuple[str, dict]
Command = Callable[[SparkSession, Namespace], None]


class CommandRegistry:
    """Decorator that registers a function as a subcommand, using its name and its docstring as help text."""

    def __init__(self) -> None:
        self._declared: list[tuple[Command, tuple[Option, ...]]] = []

    def __call__(self, *options: Option) -> Callable[[Command], Command]:
        def register(command: Command) -> Command:
            self._declared.append((command, options))
            return command

        return register

    def add_to(self, subparsers) -> None:
        for command, options in self._declared:
            name = command.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            )
            parser.set_defaults(run=command)
            for flag, kwargs in options:
                parser.add_argument(flag, **kwargs)


def required(flag: str, help_text: str, **kwargs) -> Option:
    return flag, {"help": help_text, "required": True, **kwargs}


def optional(flag: str, help_text: str, **kwargs) -> Option:
    default_suffix = " (default: %(default)s)" if "default" in kwargs else ""
    return flag, {"help": help_text + default_suffix, **kwargs}


def _minutes(text: str) -> float:
    if float(text) < 0:
        raise ArgumentTypeError("must not be negative")
    return float(text)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("must have the form key=value")
    return key, value


OUTPUT = required("--output", "folder to write to")
KEYWORDS = optional(
    "--keywords", "text file with a keyword per line, in place of the built-in list"
)
LEXICON_OPTIONS = (
    KEYWORDS,
    optional(
        "--stopwords",
        "text file with a stop word per line, in place of the built-in list",
    ),
)
WATCHLIST = required("--watchlist", "text file with an account per line")
IDF = required("--idf", "folder of a saved IDF model")
BUCKETS = optional(
    "--buckets", "number of hash buckets", type=int, default=DEFAULT_BUCKETS
)
WINDOW_OPTIONS = (
    required("--window", "window length in seconds, a multiple of the slide", type=int),
    required("--slide", "seconds between window ends", type=int),
)
STREAM_OPTIONS = (
    required("--source", "folder that receives files of messages, or a Kafka topic"),
    optional("--format", "Spark's name for the kind of source", default="parquet"),
    optional(
        "--option",
        "an option of the source as key=value; may be repeated",
        type=_setting,
        action="append",
    ),
    optional(
        "--records",
        "the shape of the source's records",
        choices=RECORD_FORMATS,
        default="messages",
    ),
    required(
        "--checkpoint",
        "folder for the job's progress and results; the job resumes from it if it exists",
    ),
    required("--minutes", "how long to run; 0 means no end", type=_minutes),
    optional(
        "--drain",
        "the feed has ended: process what is there, close all windows and stop",
        action="store_true",
    ),
    optional("--files-per-batch", "the most files in one micro-batch", type=int),
)
MODEL_OPTIONS = (
    optional("--centers", "Parquet table of start centres, in place of random ones"),
    optional("--clusters", "number of random start centres", type=int, default=5),
    BUCKETS,
    optional("--weight", "weight of each random start centre", type=float, default=0.0),
    optional("--seed", "seed of the random start centres", type=int, default=0),
    optional(
        "--decay",
        "share of its weight that a cluster keeps",
        type=float,
        default=UpdateRule.decay,
    ),
    optional(
        "--decay-unit",
        "how often decay applies",
        choices=DECAY_UNITS,
        default=UpdateRule.decay_unit,
    ),
)
TREND_OPTIONS = (
    *WINDOW_OPTIONS,
    *LEXICON_OPTIONS,
    *MODEL_OPTIONS,
    optional(
        "--topics", "folder of pre-trained topics to start from; their IDF is kept"
    ),
    optional(
        "--publish-grace",
        "use publish time, and wait this many seconds for late posts",
        type=int,
    ),
    optional(
        "--per-window", "the most representatives in a snapshot", type=int, default=5
    ),
)


def lexicon(spark: SparkSession, args: Namespace) -> lexicons.Lexicon:
    return lexicons.read_lexicon(spark, args.keywords, getattr(args, "stopwords", None))


def watchlist(spark: SparkSession, args: Namespace) -> DataFrame:
    return lexicons.stage_watched_accounts(lexicons.read_lines(spark, args.watchlist))


def start_model(spark: SparkSession, args: Namespace) -> ClusterModel:
    if args.centers:
        return load_clusters(spark, args.centers)
    return init_random_model(spark, args.clusters, args.buckets, args.weight, args.seed)


def build_update_rule(args: Namespace) -> UpdateRule:
    return UpdateRule(args.decay, args.decay_unit)


def build_trend_settings(spark: SparkSession, args: Namespace) -> TrendSettings:
    topics = load_topics(spark, args.topics) if args.topics else None
    initial_model, idf = (
        (topics.clusters, topics.idf) if topics else (start_model(spark, args), None)
    )
    return TrendSettings(
        lexicon(spark, args),
        initial_model,
        args.windows,
        build_update_rule(args),
        idf,
        args.publish_grace,
    )
