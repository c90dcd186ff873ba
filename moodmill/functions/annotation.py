"""Tokenization, negation detection and word features for the Naive Bayes labeller.

A word is a sequence of letters, numbers and ASCII apostrophes. ``not`` and words ending in ``n't``
are negation cues: a word is negated if an odd number of cues precede it in its clause.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmill.functions.text import fold_case

NEGATION_PREFIX = "not_"

_WORD_CHARS = r"\p{L}\p{N}'"
_CLAUSE_DELIMITERS = ".,!?;:"
_TOKEN_PATTERN = rf"[{_WORD_CHARS}]+|\S"
# Match the letter common to all cues first so the regex fails fast at most positions.
_NEGATION_CUE_PATTERN = rf"n(?:'t|ot(?<![{_WORD_CHARS}]not))(?![{_WORD_CHARS}])"
# Captures a cue and its scope: everything up to and including the next cue or clause end.
_NEGATED_SPAN_PATTERN = rf"(?s)({_NEGATION_CUE_PATTERN})(.*?(?:[{_CLAUSE_DELIMITERS}]|{_NEGATION_CUE_PATTERN}|\z))"
# An uppercase marker cannot collide with lowercased text.
_SPAN_MARKER = "X"


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive ASCII whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def tokenize_words(text: Column | str) -> Column:
    """Split text into words and individual non-word characters, in order, skipping ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def normal_forms(tokens: Column | str) -> Column:
    """Lowercase each token and strip non-letters. Tokens without letters become empty strings."""
    letters = F.regexp_replace(_join_lowercase_tokens(tokens), r"[^ \p{L}]+", "")
    return F.slice(F.split(letters, " "), 2, F.size(tokens))


def negation_flags(tokens: Column | str) -> Column:
    """Return a boolean per token indicating whether it is negated."""

    def span_flags(span: Column, index: Column) -> Column:
        n_tokens = F.octet_length(span) - F.octet_length(F.replace(span, F.lit(" ")))
        return F.array_repeat(_is_odd(index), n_tokens)

    return F.flatten(
        F.transform(
            F.split(_mark_negations(_join_lowercase_tokens(tokens)), _SPAN_MARKER),
            span_flags,
        )
    )


def word_features(text: Column | str) -> Column:
    """Extract lowercase, letters-only words in order, prefixing negated words with ``not_``.

    Equivalent to combining the non-empty `normal_forms` with their `negation_flags`, but skips
    building the token array because this runs on every scored text.
    """

    def span_features(span: Column, index: Column) -> Column:
        words = F.regexp_extract_all(span, F.lit(r"\p{L}+"), 0)
        negated = F.transform(
            words, lambda word: F.concat(F.lit(NEGATION_PREFIX), word)
        )
        return F.when(_is_odd(index), negated).otherwise(words)

    # Pad non-word characters so final-sigma lowercasing does not depend on letters beyond adjacent punctuation.
    padded_text = F.regexp_replace(text, rf"[^{_WORD_CHARS}]", " $0 ")
    sigma_safe_text = F.coalesce(
        F.when(F.contains(text, F.lit("Σ")), padded_text), text
    )
    cleaned_text = F.regexp_replace(
        _mark_negations(_lowercase_text(sigma_safe_text)), r"[\p{N}']", ""
    )
    return F.flatten(F.transform(F.split(cleaned_text, _SPAN_MARKER), span_features))


def with_ngrams(words: Column, max_n: int) -> Column:
    """Return the words followed by all space-joined n-grams of length 2 to ``max_n``."""

    def build_ngrams(unigrams: Column) -> Column:
        ngrams = [unigrams]
        for n in range(2, max_n + 1):
            last_words = F.slice(unigrams, n, F.size(unigrams))
            extended = F.zip_with(
                ngrams[-1],
                last_words,
                lambda prefix, word: F.concat(prefix, F.lit(" "), word),
            )
            ngrams.append(F.array_compact(extended))
        return F.concat(*ngrams)

    # Bind the words to a lambda argument so the expression is evaluated once rather than per reference.
    return F.transform(F.array(words), build_ngrams)[0] if max_n > 1 else words


def text_features(text: Column | str, max_n: int = 1) -> Column:
    """Extract the labeller's input features: distinct n-grams of up to ``max_n`` words."""
    return F.array_distinct(with_ngrams(word_features(text), max_n))


def feature_length(feature: Column | str) -> Column:
    """Return the number of words in a feature."""
    return F.size(F.split(feature, " "))


def _lowercase_text(text: Column) -> Column:
    """Lowercase text, mapping dotted capital I to plain I first so its combining dot does not split the word."""
    return fold_case(F.replace(text, F.lit("İ"), F.lit("I")))


def _join_lowercase_tokens(tokens: Column | str) -> Column:
    """Join tokens into one lowercase string, with a space before each token."""
    return _lowercase_text(F.array_join(F.array_prepend(tokens, ""), " "))


def _mark_negations(lowercased: Column) -> Column:
    """Wrap each negated span in markers, so splitting on the marker puts negated spans at odd indices."""
    return F.regexp_replace(
        lowercased, _NEGATED_SPAN_PATTERN, f"$1{_SPAN_MARKER}$2{_SPAN_MARKER}"
    )


def _is_odd(index: Column) -> Column:
    return index % 2 == 1
