"""Keyword-labelled training examples and label quality checks.

A text is in the happy branch if it contains the happy keyword and in the sad branch if it contains
the sad one; it may be in both. Branch matching is case-sensitive, while labelling is case-insensitive
and gives happy precedence, so balanced branches do not guarantee balanced labels.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.keywords import (
    DEFAULT_KEYWORDS,
    Keywords,
    contains,
    contains_ignore_case,
    has_keyword,
    keyword_label,
    keyword_tokens,
)
from moodmill.functions.numbers import utc_day
from moodmill.operators.balancing import balance_classes, union_classes
from moodmill.operators.messages import select_text
from moodmill.operators.splitting import train_valid_split
from moodmill.operators.summaries import summary_rows
from moodmill.sources.scratch import stage_table


def filter_keyword(tweets: DataFrame, keyword: str) -> DataFrame:
    """Return the rows whose ``text`` contains the keyword (case-sensitive)."""
    return tweets.filter(contains("text", keyword))


def keyword_rows(tweets: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS) -> DataFrame:
    """Return the rows that contain either keyword, with a 0/1 ``label``. Rows matching both appear once."""
    return tweets.filter(has_keyword("text", keywords)).withColumn(
        "label", keyword_label("text", keywords)
    )


def keyword_branches(
    tweets: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Explode each tweet into one row per matching ``branch``, in a single scan."""
    branch_names = [
        F.when(contains("text", keyword), name)
        for name, keyword in keywords.branches.items()
    ]
    keyword_tweets = tweets.filter(has_keyword("text", keywords))
    return keyword_tweets.select(
        F.explode(F.array(*branch_names)).alias("branch"), "*"
    ).filter(F.col("branch").isNotNull())


def balanced_branches(
    tweets: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return ``branch``, ``tweet_id`` and ``text``, downsampled to the smaller branch's size by id, then text."""
    branches = keyword_branches(select_text(tweets), keywords)
    return balance_classes(
        branches, "branch", list(keywords.branches), ["tweet_id", "text"]
    )


def keyword_examples(
    tweets: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return the balanced branches with ``label`` and ``tokens``. The keywords are removed from the tokens."""
    return with_label_and_tokens(balanced_branches(tweets, keywords), keywords)


def split_keyword_examples(
    tweets: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return `keyword_examples` with a 70/30 ``split``, staged so training and evaluation do not rescan the tweets."""
    return with_label_and_tokens(
        stage_table(train_valid_split(balanced_branches(tweets, keywords))), keywords
    )


def with_label_and_tokens(
    df: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Add the keyword ``label`` of each ``text`` and its ``tokens`` with the keywords removed."""
    return df.withColumns(
        {
            "label": keyword_label("text", keywords),
            "tokens": keyword_tokens("text", keywords),
        }
    )


def keyword_counts(
    tweets: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows analysed, matches in each branch and in both, and the balanced branch size, overall or per group."""
    has_happy, has_sad = (contains("text", keyword) for keyword in keywords)
    return (
        tweets.groupBy(*by)
        .agg(
            F.count("*").alias("analysed"),
            F.count_if(has_happy).alias("happy_matches"),
            F.count_if(has_sad).alias("sad_matches"),
            F.count_if(has_happy & has_sad).alias("both_matches"),
        )
        .withColumn("branch_size", F.least("happy_matches", "sad_matches"))
    )


def daily_balance_counts(
    tweets: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Count the rows ``available`` and ``kept`` by balancing per branch and UTC day. Undated rows have a null day."""
    branches = keyword_branches(tweets, keywords).select(
        "branch", "tweet_id", utc_day("created_at").alias("utc_day")
    )
    balanced = balance_classes(
        branches, "branch", list(keywords.branches), ["tweet_id"]
    )
    combined = union_classes(
        branches.withColumn("is_kept", F.lit(False)),
        balanced.withColumn("is_kept", F.lit(True)),
    )
    counts = combined.groupBy("branch", "utc_day").agg(
        F.count_if(~F.col("is_kept")).alias("available"),
        F.count_if("is_kept").alias("kept"),
    )
    return counts.withColumn("kept_share", F.col("kept") / F.col("available"))


def audit_keyword_labels(
    tweets: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Count ambiguous, negated, substring-only and missed keyword matches, one row per branch."""

    def build_row(name: str, keyword: str) -> dict[str, Column | str]:
        in_branch = contains("text", keyword)
        has_whole_word = F.col("text").rlike(
            rf"(?:\A|\P{{L}}){re.escape(keyword)}(?!\p{{L}})"
        )
        return {
            "branch": name,
            "n_rows": F.count_if(in_branch),
            "in_both": F.count_if(
                contains("text", keywords.happy) & contains("text", keywords.sad)
            ),
            "labelled_happy": F.count_if(
                in_branch & contains_ignore_case("text", keywords.happy)
            ),
            "negated": F.count_if(
                in_branch & contains_ignore_case("text", f"not {keyword}")
            ),
            "inside_word_only": F.count_if(in_branch & ~has_whole_word),
            "missed_by_case": F.count_if(
                ~in_branch & contains_ignore_case("text", keyword)
            ),
        }

    return summary_rows(
        tweets,
        [build_row(name, keyword) for name, keyword in keywords.branches.items()],
    )
