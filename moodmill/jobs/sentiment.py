"""End-to-end sentiment jobs that label tweets either by keyword or with the Naive Bayes labeller."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.keywords import DEFAULT_KEYWORDS, Keywords, keyword_text
from moodmill.operators.boosting import (
    DEEP_TREE_SETTINGS,
    DEFAULT_TREE_SETTINGS,
    TreeSettings,
    fit_and_predict,
)
from moodmill.operators.evaluation import evaluation_report
from moodmill.operators.keyword_labels import keyword_counts, split_keyword_examples
from moodmill.operators.labeller import Labeller, model_examples, weak_label
from moodmill.operators.messages import (
    failure_counts,
    flag_failures,
    quarantine_failures,
)
from moodmill.operators.splitting import train_valid_split
from moodmill.operators.tuning import Grid, one_at_a_time_sweep
from moodmill.sources.csv_files import (
    EXPORT_TEXT_FIELD,
    EXPORT_WIDTH,
    read_labeled_csv,
    read_raw_csv,
    read_tweet_texts,
)
from moodmill.sources.files import require_paths_absent
from moodmill.sources.predictions import SPLITS, read_predictions, write_predictions
from moodmill.sources.scratch import materialize, stage_table

# Default name for the dump in the report.
DEFAULT_TOPIC = "pizza"
NULL_TEXT = "null_text"
TUNING_PARAM_VALUES = {
    "train_pct": (50, 90),
    "n_trees": (10, 30),
    "max_depth": (2, 4, 10),
}


def run_keyword_job(
    spark: SparkSession,
    dump_path: str,
    output_path: str,
    topic: str = DEFAULT_TOPIC,
    keywords: Keywords = DEFAULT_KEYWORDS,
    settings: TreeSettings = DEEP_TREE_SETTINGS,
) -> DataFrame:
    """Label a CSV tweet dump by keyword, balance the classes, train a GBT model, and save and evaluate its predictions.

    Label/prediction pairs are written to ``<output_path>/train`` and ``<output_path>/valid`` and read back
    to compute the report. ``topic`` only names the dump in the report; it does not filter rows.
    """
    require_paths_absent(spark, *(f"{output_path}/{split}" for split in SPLITS))
    # Stage the dump so it is parsed once. Tweets without a keyword are only counted, so their text is not stored.
    tweets = stage_table(
        read_tweet_texts(spark, dump_path).withColumn(
            "text", keyword_text("text", keywords)
        )
    )
    counts = keyword_counts(tweets, keywords).first()
    examples = split_keyword_examples(tweets, keywords)
    write_predictions(fit_and_predict(examples, settings), output_path)
    return evaluation_report(
        read_predictions(spark, output_path),
        topic=topic,
        analysed=counts.analysed,
        happy_matches=counts.happy_matches,
        sad_matches=counts.sad_matches,
        labelled_happy=F.count_if(F.col("label") == 1),
    )


def run_model_job(
    spark: SparkSession,
    export_path: str,
    corpus_path: str,
    export_width: int = EXPORT_WIDTH,
    text_field: int = EXPORT_TEXT_FIELD,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    failures_path: str | None = None,
) -> DataFrame:
    """Fit the labeller on a CSV corpus, label an untyped CSV export, then train and evaluate a GBT model on it.

    ``text_field`` is a zero-based index. Records that cannot be labelled are counted and, if
    ``failures_path`` is set, written there by `save_failed_records`.
    """
    if failures_path:
        save_failed_records(spark, export_path, failures_path, export_width, text_field)
    keyed_messages = _read_export_messages(spark, export_path, export_width, text_field)
    messages = stage_table(train_valid_split(keyed_messages, "record").drop("record"))
    counts = failure_counts(flag_failures(messages, {"text": NULL_TEXT})).first()

    labeller = Labeller.fit(read_labeled_csv(spark, corpus_path))
    examples = materialize(model_examples(messages, labeller).drop("text"))
    predictions = fit_and_predict(examples, settings)
    return evaluation_report(
        predictions, **counts.asDict(), labelled_happy=F.count_if(F.col("label") == 1)
    )


def save_failed_records(
    spark: SparkSession,
    export_path: str,
    output_path: str,
    export_width: int = EXPORT_WIDTH,
    text_field: int = EXPORT_TEXT_FIELD,
) -> DataFrame:
    """Write export records that cannot be labelled to Parquet and return them, with all fields plus ``error``.

    Malformed lines are not parsed into records, so they do not count as failures.
    """
    require_paths_absent(spark, output_path)
    records = read_raw_csv(spark, export_path, export_width)
    _, failed_records = quarantine_failures(
        records, {records.columns[text_field]: NULL_TEXT}
    )
    failed_records.write.parquet(output_path)
    return spark.read.schema(failed_records.schema).parquet(output_path)


def run_model_tuning(
    spark: SparkSession,
    export_path: str,
    corpus_path: str,
    param_values: Grid = TUNING_PARAM_VALUES,
    base_settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    export_width: int = EXPORT_WIDTH,
    text_field: int = EXPORT_TEXT_FIELD,
) -> DataFrame:
    """Report errors and overfitting of `run_model_job` at ``base_settings``, then vary one parameter at a time.

    The export is labelled once for the whole sweep. Untrainable configurations are reported with null errors.
    """
    labeller = Labeller.fit(read_labeled_csv(spark, corpus_path))
    messages = _read_export_messages(spark, export_path, export_width, text_field)
    examples = stage_table(model_examples(messages, labeller).drop("text"))
    labelled_happy = (
        F.lit(examples.filter(F.col("label") == 1).count())
        .cast("long")
        .alias("labelled_happy")
    )
    report = one_at_a_time_sweep(examples, param_values, base_settings, key="record")
    return report.select(
        *param_values,
        "examples",
        labelled_happy,
        "train_examples",
        "train_error",
        "valid_error",
        "gap",
    )


def run_labelling_job(
    messages: DataFrame, corpus_path: str, text_col: str = "text"
) -> DataFrame:
    """Fit the labeller on a CSV corpus and add its prediction for ``text_col`` to any table as ``final_sentiment``."""
    return weak_label(
        messages, read_labeled_csv(messages.sparkSession, corpus_path), text_col
    )


def _read_export_messages(
    spark: SparkSession, export_path: str, export_width: int, text_field: int
) -> DataFrame:
    """Read each record's ``text``, keyed by the full ``record`` serialized as JSON.

    Exports have no reliable id, and keying by content keeps duplicate lines in the same train/validation split.
    """
    records = read_raw_csv(spark, export_path, export_width)
    return records.select(
        records[text_field].alias("text"),
        F.to_json(F.array(*records.columns)).alias("record"),
    )
