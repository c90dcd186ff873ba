"""Row-by-row Python reference implementations used to verify the Spark implementations."""

import hashlib
import math
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import regex


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def space_tokens(text: str) -> list[str]:
    tokens = text.split(" ")
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def has_keyword(text: str | None) -> bool:
    return text is not None and ("happy" in text or "sad" in text)


def keyword_label(text: str | None) -> int | None:
    return int("happy" in text.lower()) if has_keyword(text) else None


def keyword_tokens(text: str) -> list[str]:
    return space_tokens(text.lower().replace("happy", "").replace("sad", ""))


def mentions(text: str | None, topic: str) -> bool:
    return text is not None and topic.lower() in text.lower()


def assign_split(key: int) -> str:
    return (
        "train"
        if hashlib.md5(f"42:{key}".encode()).hexdigest() < "b3333333"
        else "valid"
    )


def keyword_examples(tweets: list[dict]) -> list[dict]:
    ordered = sorted(
        (tweet for tweet in tweets if tweet["text"]),
        key=lambda tweet: (tweet["tweet_id"], tweet["text"]),
    )
    branches = {
        keyword: [tweet for tweet in ordered if keyword in tweet["text"]]
        for keyword in ("happy", "sad")
    }
    min_size = min(map(len, branches.values()))
    return [
        tweet
        | {
            "branch": keyword,
            "label": keyword_label(tweet["text"]),
            "split": assign_split(tweet["tweet_id"]),
        }
        for keyword, matches in branches.items()
        for tweet in matches[:min_size]
    ]


def normal_tokens(text: str) -> list[tuple[str, bool]]:
    negated, tokens = False, []
    for token in map(str.lower, regex.findall(r"[\p{L}\p{N}']+|[^\t-\r ]", text)):
        tokens.append((regex.sub(r"\P{L}", "", token), negated))
        if token in set(".,!?;:"):
            negated = False
        elif token == "not" or token.endswith("n't"):
            negated = not negated
    return tokens


def word_features(text: str) -> list[str]:
    return ["not_" * negated + token for token, negated in normal_tokens(text) if token]


def text_features(text: str, max_n: int = 1) -> set[str]:
    words = word_features(text)
    return {
        " ".join(words[i : i + n])
        for n in range(1, max_n + 1)
        for i in range(len(words) - n + 1)
    }


def usable_sentences(corpus: list[dict]) -> list[dict]:
    labelled = [
        row for row in corpus if row["train_sentiment"] in ("positive", "negative")
    ]
    return [row for row in labelled if row["train_text"] is not None]


def fit_weights(
    corpus: list[dict], max_n: int = 1, min_count: int = 1, top_k: int | None = None
) -> dict[str, Decimal]:
    label_counts = Counter()
    for row in usable_sentences(corpus):
        is_positive = row["train_sentiment"] == "positive"
        for feature in text_features(row["train_text"], max_n):
            label_counts[feature, is_positive] += 1
            if " " not in feature:
                label_counts[
                    feature[4:] if feature.startswith("not_") else f"not_{feature}",
                    not is_positive,
                ] += 1
    counts = {
        feature: (label_counts[feature, True], label_counts[feature, False])
        for feature, _ in label_counts
    }
    counts = {
        feature: pair for feature, pair in counts.items() if sum(pair) >= min_count
    }
    if top_k is not None:
        totals = [sum(column) for column in zip(*counts.values())]
        ranked = sorted(
            counts,
            key=lambda feature: (
                -_mutual_information(counts[feature], totals),
                feature,
            ),
        )
        counts = {feature: counts[feature] for feature in ranked[:top_k]}
    positives, negatives = (sum(column) for column in zip(*counts.values()))
    return {
        feature: round(
            Decimal(math.log((p + 1) / (n + 1)) + math.log(negatives / positives)), 9
        )
        for feature, (p, n) in counts.items()
    }


def score(text: str, weights: dict[str, Decimal], max_n: int = 1) -> Decimal:
    return sum(
        (weights.get(feature, 0) for feature in text_features(text, max_n)), Decimal(0)
    )


def count_errors(
    sentences: list[dict], weights: dict[str, Decimal], max_n: int = 1
) -> int:
    predictions = [
        "positive" if score(row["train_text"], weights, max_n) > 0 else "negative"
        for row in sentences
    ]
    return sum(
        prediction != row["train_sentiment"]
        for prediction, row in zip(predictions, sentences)
    )


def csv_fields(line: str) -> list[str | None] | None:
    """Parse a CSV line into fields, or return None if its quoting is ambiguous."""
    fields, state, pos = [""], "start", 0
    while pos < len(line):
        char = line[pos]
        if state == "quoted":
            if line.startswith('\\"', pos):
                fields[-1] += '"'
                pos += 1
            elif char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == ",":
            fields.append("")
            state = "start"
        elif state == "closed":
            return None
        elif state == "start" and char == '"':
            state = "quoted"
        else:
            fields[-1] += char
            state = "plain"
        pos += 1
    return [field or None for field in fields]


def _mutual_information(present: tuple[int, int], totals: list[int]) -> float:
    absent = [total - count for total, count in zip(totals, present)]
    return math.fsum(
        count / sum(totals) * math.log(count * sum(totals) / (sum(row) * total))
        for row in (present, absent)
        for count, total in zip(row, totals)
        if count
    )
