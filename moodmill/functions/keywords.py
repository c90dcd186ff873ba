"""Labels and tokens derived from a pair of keywords."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmill.functions.text import fold_case, split_on_space

HAPPY = "happy"
SAD = "sad"
LABELS = {HAPPY: 1, SAD: 0}


class Keywords(NamedTuple):
    """Literal substrings used to label a text as happy or sad."""

    happy: str = "happy"
    sad: str = "sad"

    @property
    def branches(self) -> dict[str, str]:
        """Mapping from each branch name (``happy`` or ``sad``) to its filter keyword."""
        return {HAPPY: self.happy, SAD: self.sad}


DEFAULT_KEYWORDS = Keywords()


def contains(text: Column | str, keyword: str) -> Column:
    """Check for a case-sensitive substring match of the keyword, including within a word."""
    return F.contains(text, F.lit(keyword))


def contains_ignore_case(text: Column | str, keyword: str) -> Column:
    """Check whether the text contains the keyword after lowercasing both."""
    return F.contains(fold_case(text), fold_case(F.lit(keyword)))


def has_keyword(text: Column | str, keywords: Keywords = DEFAULT_KEYWORDS) -> Column:
    """Check whether the text contains either keyword (case-sensitive)."""
    return contains(text, keywords.happy) | contains(text, keywords.sad)


def keyword_text(text: Column | str, keywords: Keywords = DEFAULT_KEYWORDS) -> Column:
    """Return the text if it contains either keyword (case-sensitive), otherwise null."""
    return F.when(
        has_keyword(text, keywords), F.col(text) if isinstance(text, str) else text
    )


def keyword_label(text: Column | str, keywords: Keywords = DEFAULT_KEYWORDS) -> Column:
    """Return 1 if the text contains the happy keyword (case-insensitive), otherwise 0. Negation is ignored."""
    return contains_ignore_case(text, keywords.happy).cast("int")


def optional_keyword_label(
    text: Column | str, keywords: Keywords = DEFAULT_KEYWORDS
) -> Column:
    """Return the keyword label if the text contains either keyword (case-sensitive), otherwise null."""
    return F.when(has_keyword(text, keywords), keyword_label(text, keywords))


def label_name(label: Column) -> Column:
    """Map label 1 to ``happy`` and label 0 to ``sad``."""
    return F.when(label == LABELS[HAPPY], HAPPY).when(label == LABELS[SAD], SAD)


def remove_keywords(
    text: Column | str, keywords: Keywords = DEFAULT_KEYWORDS
) -> Column:
    """Lowercase the text and remove the keywords to prevent label leakage into the features.

    Keywords are removed sequentially, so a sad keyword formed by removing a happy keyword
    is also removed.
    """
    cleaned_text = fold_case(text)
    for keyword in keywords:
        cleaned_text = F.replace(cleaned_text, fold_case(F.lit(keyword)))
    return cleaned_text


def keyword_tokens(text: Column | str, keywords: Keywords = DEFAULT_KEYWORDS) -> Column:
    """Remove the keywords and tokenize the text for the keyword classifier, retaining empty tokens."""
    return split_on_space(remove_keywords(text, keywords))


def tokenize_without_keywords(
    text: Column | str, keywords: Keywords = DEFAULT_KEYWORDS
) -> Column:
    """Remove the keywords and return the non-empty tokens, for human-readable reports."""
    return F.array_remove(F.split(remove_keywords(text, keywords), " "), "")
