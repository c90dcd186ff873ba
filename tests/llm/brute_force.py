"""Brute-force reference implementations of the deduplication operators, over lists of (id, text)."""

import hashlib
import itertools
import math
from collections import Counter, defaultdict
from fractions import Fraction


def as_bytes(text):
    return (text or "").encode()


def rank(doc_id):
    return math.inf if doc_id is None else doc_id


def find_spans(flags):
    spans, offset = [], 0
    for flag, group in itertools.groupby(flags):
        size = len(list(group))
        if flag:
            spans.append((offset, offset + size))
        offset += size
    return tuple(spans)


def _mark_repeats(items, window_size, is_duplicate):
    mask, span_end = [], 0
    for i in range(len(items)):
        if i + window_size <= len(items) and is_duplicate(items[i : i + window_size]):
            span_end = i + window_size
        mask.append(i < span_end)
    return mask


def repeated_bytes(rows, window_size):
    """Yield (id, byte count, duplicate spans, remaining bytes) for each row."""
    texts = [as_bytes(text) for _, text in rows]
    window_counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        mask = _mark_repeats(
            text, window_size, lambda window: window_counts[window] > 1
        )
        yield doc_id, len(text), find_spans(mask), bytes(
            byte for byte, removed in zip(text, mask) if not removed
        )


def repeated_words(rows, ngram_size):
    """Yield (id, word count, removed word count, duplicate spans, remaining text) for each row."""
    texts = [tuple(as_bytes(text).split()) for _, text in rows]
    min_rank = defaultdict(lambda: math.inf)
    for (doc_id, _), words in zip(rows, texts):
        for i in range(len(words) - ngram_size + 1):
            min_rank[words[i : i + ngram_size]] = min(
                min_rank[words[i : i + ngram_size]], rank(doc_id)
            )
    for (doc_id, _), words in zip(rows, texts):
        mask = _mark_repeats(
            words,
            ngram_size,
            lambda window, doc_rank=rank(doc_id): min_rank[window] < doc_rank,
        )
        deduped_text = b" ".join(
            word for word, removed in zip(words, mask) if not removed
        ).decode()
        yield doc_id, len(words), sum(mask), find_spans(mask), deduped_text


def shingles(text, ngram_size):
    words = tuple(as_bytes(text).lower().split())
    return (
        {words[i : i + ngram_size] for i in range(max(len(words) - ngram_size + 1, 1))}
        if words
        else set()
    )


def linked_groups(sets, threshold):
    """Link sets by Jaccard similarity and return the smallest index in each set's connected component."""
    threshold, labels = Fraction(str(threshold)), list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        overlap = len(sets[i] & sets[j])
        if (
            overlap
            and labels[i] != labels[j]
            and overlap >= threshold * (len(sets[i]) + len(sets[j]) - overlap)
        ):
            new_label, old_label = sorted((labels[i], labels[j]))
            labels = [new_label if label == old_label else label for label in labels]
    return labels


def near_duplicate_groups(rows, ngram_size, threshold):
    """Yield (id, shingle count, smallest id in the group, group size) for each row."""
    shingle_sets = [shingles(text, ngram_size) for _, text in rows]
    labels = linked_groups(shingle_sets, threshold)
    for (doc_id, _), doc_shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(rows, labels)
            if other_label == label
        ]
        yield doc_id, len(doc_shingles), min(member_ids, key=rank), len(member_ids)


def exact_duplicate_groups(rows):
    """Yield (id, canonical id, group size, digest) for each row."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join(as_bytes(text).split())].append(
            (-len(text or ""), rank(doc_id), doc_id)
        )
    for content, members in groups.items():
        canonical = min(members, key=lambda member: member[:2])
        for *_, doc_id in members:
            yield doc_id, canonical[2], len(members), hashlib.sha256(content).digest()
