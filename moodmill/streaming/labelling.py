"""Label, score and classify deliveries as they arrive, and incrementally update the labeller's weights."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from moodmill.functions.hashing import text_digest
from moodmill.functions.keywords import DEFAULT_KEYWORDS, Keywords, has_keyword
from moodmill.operators.classifier import KeywordClassifier
from moodmill.operators.keyword_labels import with_label_and_tokens
from moodmill.operators.labeller import Labeller, fit_polarity
from moodmill.operators.messages import select_text
from moodmill.sources.stored_tables import AppendTable, KeyedTable
from moodmill.streaming.repeats import drop_local_duplicates
from moodmill.streaming.sinks import append_to, batch_writer, upsert_into

WEIGHT_KEY = ("feature",)


def collect_keyword_examples(
    feed: DataFrame, examples: AppendTable, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataStreamWriter:
    """Append each distinct version of a keyword tweet with its label and tokens.

    Duplicates can arrive arbitrarily late, so the deduplication state never expires. It stores an
    ID and a digest per version instead of the full text.
    """
    versions = drop_local_duplicates(
        select_text(feed).filter(has_keyword("text", keywords))
    )
    deduped = (
        versions.withColumn("digest", text_digest("text"))
        .dropDuplicates(["tweet_id", "digest"])
        .drop("digest")
    )
    return append_to(with_label_and_tokens(deduped, keywords), examples)


def score_deliveries(
    feed: DataFrame, labeller: Labeller, scores: AppendTable
) -> DataStreamWriter:
    """Append the labeller's score and predicted sentiment for every delivery.

    A delivery never spans micro-batches, so each batch is scored statelessly as a static DataFrame.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored = labeller.score(batch_df, ["delivery_id", "tweet_id"])
        scores.append(
            scored.select("delivery_id", "tweet_id", "score", "sentiment"), batch_id
        )

    return batch_writer(
        feed.select("delivery_id", "tweet_id", "text"), scores, write_batch
    )


def classify_deliveries(
    feed: DataFrame, model_path: str, predictions: AppendTable
) -> DataStreamWriter:
    """Append a saved `KeywordClassifier`'s prediction for every delivery. A restart loads the same model."""
    classified = KeywordClassifier.load(feed.sparkSession, model_path).classify(feed)
    return append_to(
        classified.select("delivery_id", "tweet_id", "keyword_label", "prediction"),
        predictions,
    )


def update_weights(corpus: DataFrame, weights: KeyedTable) -> DataStreamWriter:
    """Upsert labeller weights, keyed by ``feature``, from a stream of labelled sentences.

    A weight depends only on its own feature's counts, so a batch updates only the features it contains.
    """
    return upsert_into(fit_polarity(corpus), weights)
