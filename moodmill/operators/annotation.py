"""Text annotation stages of the labeller, each exposed as a separate column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.annotation import (
    negation_flags,
    normal_forms,
    normalize_whitespace,
    tokenize_words,
)

ANNOTATION_COLUMNS = ("document", "token", "normal", "negated", "result_sentiment")


def assemble_document(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``document``: whitespace-normalized text as ``result``, with inclusive ``begin``/``end`` code point offsets."""
    normalized_text = F.col("document")
    document = F.struct(
        F.lit(0).alias("begin"),
        (F.length(normalized_text) - 1).alias("end"),
        normalized_text.alias("result"),
    )
    normalized_df = rows.withColumn("document", normalize_whitespace(text_col))
    return normalized_df.withColumn(
        "document", F.when(normalized_text.isNotNull(), document)
    )


def tokenize(documents: DataFrame, text_col: str = "document.result") -> DataFrame:
    """Add ``token``: words and other characters in order, preserving case. Raw text and its document tokenize alike."""
    return documents.withColumn("token", tokenize_words(text_col))


def normalize_tokens(tokenized: DataFrame) -> DataFrame:
    """Add two arrays aligned with ``token``: each token's ``normal`` form and its ``negated`` flag."""
    return tokenized.withColumns(
        {"normal": normal_forms("token"), "negated": negation_flags("token")}
    )


def finish_annotations(
    annotated: DataFrame, annotation_cols: Sequence[str] = ANNOTATION_COLUMNS
) -> DataFrame:
    """Replace the annotation columns with ``final_sentiment``: the sentiment as an array, or null if it is missing."""
    sentiment = F.col("result_sentiment")
    return annotated.withColumn(
        "final_sentiment", F.when(sentiment.isNotNull(), F.array(sentiment))
    ).drop(*annotation_cols)
