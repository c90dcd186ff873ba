"""Run the sentiment jobs and built-in queries from the command line or through spark-submit."""

import inspect
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession

from moodmill.catalog import all_queries
from moodmill.functions.keywords import DEFAULT_KEYWORDS, Keywords
from moodmill.jobs.classification import backtest, train_and_save
from moodmill.jobs.loading import load_dump
from moodmill.jobs.sentiment import (
    DEFAULT_TOPIC,
    TUNING_PARAM_VALUES,
    run_keyword_job,
    run_labelling_job,
    run_model_job,
    run_model_tuning,
)
from moodmill.operators.boosting import (
    DEEP_TREE_SETTINGS,
    DEFAULT_TREE_SETTINGS,
    TreeSettings,
    UntrainableError,
)
from moodmill.operators.classifier import KeywordClassifier
from moodmill.sources.csv_files import EXPORT_TEXT_FIELD, EXPORT_WIDTH
from moodmill.sources.files import require_paths_absent
from moodmill.sources.stored_tables import AppendTable
from moodmill.streaming.ingest import file_counts, load_files
from moodmill.streaming.sinks import run_available_now
from moodmill.streaming.sources import watch_lines

MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and display its result, or write it as Parquet if ``--output`` is given."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return

    spark = SparkSession.builder.appName(f"moodmill {args.command}").getOrCreate()
    try:
        if args.output:
            require_paths_absent(spark, args.output)
        result = args.run(spark, args)
    except (UntrainableError, FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"moodmill: {error}") from error
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=60)


def _run_keyword_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Label a CSV dump by keyword, train a GBT model, save its predictions and report accuracy per class."""
    return run_keyword_job(
        spark,
        args.dump,
        args.predictions,
        args.topic,
        _keywords(args),
        _build_tree_settings(args),
    )


def _run_model_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Label a CSV export with the Naive Bayes labeller, train a GBT model and report accuracy per class."""
    return run_model_job(
        spark,
        args.export,
        args.corpus,
        args.fields,
        args.text_field,
        _build_tree_settings(args),
        args.failures,
    )


def _run_tuning_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the model job's error and overfitting across split ratios, tree counts and tree depths."""
    return run_model_tuning(
        spark,
        args.export,
        args.corpus,
        TUNING_PARAM_VALUES,
        _build_tree_settings(args),
        args.fields,
        args.text_field,
    )


def _run_backtest_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train on a Parquet table's tweets before a UTC cutoff date and report daily accuracy from that date onward."""
    cutoff = datetime.combine(args.day, time.min, timezone.utc)
    return backtest(
        spark.read.parquet(args.table),
        cutoff,
        _build_tree_settings(args),
        _keywords(args),
    ).orderBy("utc_day")


def _run_label_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Label each row of a Parquet table as positive or negative using a labeller fitted on a CSV corpus."""
    return run_labelling_job(spark.read.parquet(args.table), args.corpus, args.text_col)


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the keyword classifier on a Parquet table of tweets and save it."""
    return train_and_save(
        spark.read.parquet(args.table),
        args.model,
        _build_tree_settings(args),
        _keywords(args),
    )


def _run_classify_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Classify the texts in a Parquet table with a saved classifier."""
    return KeywordClassifier.load(spark, args.model).classify(
        spark.read.parquet(args.table)
    )


def _run_load_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a CSV dump into a typed Parquet table and quarantine malformed lines."""
    return load_dump(spark, args.dump, args.table, args.quarantine)


def _run_ingest_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest the dump files added to a directory since the last run and report counts per file."""
    tweets_table = AppendTable(spark, f"{args.store}/tweets")
    counts_table = AppendTable(spark, f"{args.store}/counts")
    lines = watch_lines(spark, args.inbox)
    run_available_now(load_files(lines, tweets_table, counts_table, _keywords(args)))
    return file_counts(counts_table)


def _run_query_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query on a data directory."""
    return all_queries()[args.name](spark, args.data_dir)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="moodmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], DataFrame],
        *path_args: str,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.set_defaults(run=handler)
        return subparser

    keyword_parser = add_command(
        "keyword-job", _run_keyword_command, "dump", "predictions"
    )
    keyword_parser.add_argument(
        "--topic", default=DEFAULT_TOPIC, help="the dump's name in the report"
    )
    _add_keyword_options(keyword_parser)
    _add_tree_options(keyword_parser, DEEP_TREE_SETTINGS)

    model_parser = add_command("model-job", _run_model_command, "export", "corpus")
    model_parser.add_argument(
        "--failures",
        help="write the records that cannot be labelled to this new Parquet folder",
    )
    for export_parser in (
        model_parser,
        add_command("model-tuning", _run_tuning_command, "export", "corpus"),
    ):
        export_parser.add_argument(
            "--fields",
            type=int,
            default=EXPORT_WIDTH,
            help="fields in a complete record",
        )
        export_parser.add_argument(
            "--text-field",
            type=int,
            default=EXPORT_TEXT_FIELD,
            help="the text's field, from 0",
        )
        _add_tree_options(export_parser, DEFAULT_TREE_SETTINGS)

    backtest_parser = add_command("backtest", _run_backtest_command, "table")
    backtest_parser.add_argument(
        "day", type=date.fromisoformat, help="the first day to test on, as YYYY-MM-DD"
    )
    for table_parser in (
        add_command("train", _train, "table", "model"),
        backtest_parser,
    ):
        _add_keyword_options(table_parser)
        _add_tree_options(table_parser, DEFAULT_TREE_SETTINGS)

    add_command("classify", _run_classify_command, "table", "model")
    add_command("label", _run_label_command, "table", "corpus").add_argument(
        "--text-col", default="text", help="the column to label"
    )
    add_command("load", _run_load_command, "dump", "table", "quarantine")
    _add_keyword_options(add_command("ingest", _run_ingest_command, "inbox", "store"))

    query_parser = add_command("query", _run_query_command)
    query_parser.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of the names that `list` shows",
    )
    query_parser.add_argument("data_dir")
    return parser


def _add_keyword_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--happy", default=DEFAULT_KEYWORDS.happy, help="the keyword of happy texts"
    )
    parser.add_argument(
        "--sad", default=DEFAULT_KEYWORDS.sad, help="the keyword of sad texts"
    )


def _add_tree_options(parser: ArgumentParser, defaults: TreeSettings) -> None:
    parser.add_argument(
        "--width", type=int, default=defaults.width, help="hash buckets in a vector"
    )
    parser.add_argument(
        "--max-depth",
        type=int,
        default=defaults.max_depth,
        help="splits on a tree's longest path",
    )
    parser.add_argument(
        "--trees", type=int, default=defaults.n_trees, help="trees in the ensemble"
    )
    parser.add_argument(
        "--tasks",
        type=int,
        default=defaults.tasks,
        help="tasks that share a fit of moderate size",
    )
    parser.add_argument(
        "--max-train-rows",
        type=int,
        help="fit on at most this many examples, drawn by hash",
    )


def _keywords(args: Namespace) -> Keywords:
    return Keywords(args.happy, args.sad)


def _build_tree_settings(args: Namespace) -> TreeSettings:
    return TreeSettings(
        args.width,
        args.max_depth,
        args.trees,
        tasks=args.tasks,
        max_train_rows=args.max_train_rows,
    )
