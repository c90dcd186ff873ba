"""Text utilities shared by keyword-based and model-based labelling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "positive"
NEGATIVE = "negative"


def fold_case(text: Column | str) -> Column:
    """Lowercase text using Unicode rules."""
    return F.lower(text)


def split_on_space(text: Column | str) -> Column:
    """Split text on single spaces, dropping trailing empty tokens.

    Leading and interior empty tokens are kept. An empty string yields one empty token, and
    a string of only spaces yields an empty array.
    """
    only_spaces = F.rlike(text, F.lit(r"\A +\z"))
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(F.rtrim(text), " ")
    )


def sentiment_to_label(sentiment: Column | str) -> Column:
    """Return 1 if a sentiment string or array contains ``positive`` (case-insensitive), else 0. Nulls propagate."""
    sentiment = F.col(sentiment) if isinstance(sentiment, str) else sentiment
    return fold_case(sentiment.cast("string")).contains(POSITIVE).cast("int")
