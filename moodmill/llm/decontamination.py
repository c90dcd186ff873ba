"""Find benchmark items in a corpus, also where their numbers, names and units were swapped for others.

Both sides are canonicalised: case and punctuation go, and numbers, names and units become typed placeholders.
Windows of these templates are hash-joined. Matches at one offset form an alignment, whose slots must be consistent:
a value of the item always has the same replacement, and different names stay different. An inconsistent alignment
asks another question in the same words, so only its unchanged windows count.

Some windows say too little to be known by their template, and match only with their own values: those without any
fixed word, and lists, which are mostly slots (6 of 8 tokens, 5 of 7 or 6, 4 of 5) that are all of one kind.
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.llm.arrays import (
    EncodedWords,
    expand_codes,
    hash_all,
    sizes_to_offsets,
    iter_text_chunks,
    rolling_hashes,
    valid_window_starts,
)
from moodmill.llm.bit_filter import BitFilter
from moodmill.llm.corpus import semi_join_docs, select_texts, with_text_hash
from moodmill.sources.scratch import stage_table

WORD, NUMBER, NAME, UNIT = range(4)
MIN_ITEM_TOKENS = 4

# Numbers that are spelled out.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
# Units of money, proportion, length, mass, volume, speed, temperature and time.
UNIT_WORDS = """
$ € £ ¥ dollar dollars cent cents euro euros yen % percent mm cm m km meter meters metre metres kilometer kilometers
kilometre kilometres centimeter centimeters inch inches ft foot feet yard yards mile miles mg g kg gram grams
kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds ml liter liters litre litres gallon gallons cup cups
mph ° degree degrees second seconds minute minutes hour hours day days week weeks month months year years
"""
# Words that are capitalised because they open a sentence, not because they are names.
SENTENCE_START_WORDS = """
a after all an and are as at but by calculate can did do does each every find for from given he her his how i if in
is it its of on she so some suppose that the their then there these they this to was we what when where which while
who why with you
"""

_WORDS_BY_KIND = {WORD: SENTENCE_START_WORDS, NUMBER: NUMBER_WORDS, UNIT: UNIT_WORDS}
_KIND_BY_WORD = {
    word: kind for kind, words in _WORDS_BY_KIND.items() for word in words.split()
}
# Kana and Han are written without spaces, so each of their characters is a token. A line break marks a word's end.
_TOKEN_PATTERN = re.compile(
    r"[^\W\d_\u3040-\u9fff]+|\d+(?:[.,/:]\d+)*|[\n$€£¥%°\u3040-\u9fff]"
)
_WINDOW_SCHEMA = "id long, text_hash long, n_tokens long, at long, template long, kinds array<tinyint>, values array<long>"
_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return one row per document and item that share a window of ``window`` tokens with consistent slots.

    Output columns are ``doc_id``, ``text_hash``, ``item_id``, ``item_tokens``, ``matched_tokens`` (the number of item
    tokens covered by matching windows) and ``reparameterised`` (whether any slot value changed). An item shorter than
    a window must match in full, and one with fewer than 4 tokens never matches. A window with no literal words, or
    one that is mostly slots and has only one kind of slot, must match by exact value.
    """
    items = select_texts(benchmark, item_col, item_text_col)
    # Names are detected by capitalisation, so each case variant of an item has a different template.
    item_text = F.col("text").cast("string")
    cases = {
        False: [item_text, F.lower(item_text)],
        True: [F.initcap(F.regexp_replace(item_text, r"\s", " "))],
    }
    variants = []
    for is_title_case, texts in cases.items():
        variant = items.select(
            "doc_id", F.explode(F.array(*texts).cast("array<binary>")).alias("text")
        ).distinct()
        variant = _windows(variant, range(min(MIN_ITEM_TOKENS, window), window + 1))
        variants.append(variant.withColumn("titled", F.lit(is_title_case)))
    item_windows = stage_table(variants[0].unionByName(variants[1]))
    widths = [
        row[0] for row in item_windows.select(F.size("values")).distinct().collect()
    ]

    doc_windows = _windows(
        select_texts(docs, id_col, text_col),
        widths,
        BitFilter(item_windows, "template", log_bits=27),
    )
    doc_windows = doc_windows.selectExpr(
        "template", "id AS doc_id", "text_hash", "at AS doc_at", "values AS fillers"
    )
    item_windows = item_windows.withColumnsRenamed(
        {"id": "item_id", "text_hash": "variant", "n_tokens": "item_tokens"}
    )
    tokens = F.arrays_zip("kinds", "values", "fillers")
    slots = F.filter(tokens, lambda t: t["kinds"] != WORD)
    names = F.filter(tokens, lambda t: t["kinds"] == NAME)
    positions = F.sequence("at", F.col("at") + F.size("values") - 1)
    changed = F.col("values") != F.col("fillers")

    # Title case makes ordinary words look like names. In windows that are mostly slots they must match exactly,
    # or any headline would match.
    renamed = F.exists(names, lambda t: t["values"] != t["fillers"])
    reworded = (
        F.col("titled") & _is_mostly_slots(F.size(slots), F.size("values")) & renamed
    )

    # An alignment has at most two matches per item window, which bounds the size of the collected lists.
    offset = (F.col("doc_at") - F.col("at")).alias("offset")
    matches = doc_windows.join(item_windows, "template").where(~reworded)
    alignments = matches.groupBy(
        *_ROW_KEY_COLUMNS, "item_id", "item_tokens", "variant", offset
    ).agg(
        (
            _is_consistent_mapping(slots, "values")
            & _is_consistent_mapping(names, "fillers")
        ).alias("consistent"),
        F.bool_or(changed).alias("changed"),
        _collect_array_union(positions).alias("places"),
        _collect_array_union(F.when(~changed, positions)).alias("unchanged_places"),
    )
    matched_positions = F.when(F.col("consistent"), F.col("places")).otherwise(
        F.col("unchanged_places")
    )
    return (
        alignments.withColumn("place", F.explode(matched_positions))
        .groupBy(*_ROW_KEY_COLUMNS, "item_id", "item_tokens")
        .agg(
            F.size(F.collect_set("place")).cast("long").alias("matched_tokens"),
            F.bool_or(F.col("consistent") & F.col("changed")).alias("reparameterised"),
        )
    )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tokens: int = 13,
    min_coverage: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    **match_options,
) -> DataFrame:
    """Flag each input row as ``contaminated`` if it matches ``min_tokens`` or ``min_coverage`` of any item's tokens.

    Also returns ``doc_id``, ``text_hash``, ``n_items`` (the number of leaked items), and the ``item_id``, ``coverage``
    and ``reparameterised`` of the item with the highest coverage, breaking ties by smallest id. Null and blank texts
    on either side never match, and long texts are searched in full. Ids may be duplicated or null: each row is
    evaluated on its own text, and a duplicate item counts once. Other columns are ignored. An empty corpus returns no
    rows, and an empty benchmark flags none. ``match_options`` is forwarded to `find_benchmark_matches`, which also
    documents the windows, such as bare lists of numbers, that must match by exact value.
    """
    matches = find_benchmark_matches(
        docs, benchmark, id_col=id_col, text_col=text_col, **match_options
    )
    coverage = F.col("matched_tokens") / F.col("item_tokens")
    leaks = matches.where(
        (F.col("matched_tokens") >= min_tokens) | (coverage >= min_coverage)
    )
    best_match = F.min(
        F.struct((-coverage).alias("shortfall"), "item_id", "reparameterised")
    )
    leaks_by_doc = leaks.groupBy(F.struct(*_ROW_KEY_COLUMNS).alias("row")).agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    doc_keys = with_text_hash(select_texts(docs, id_col, text_col)).select(
        F.struct(*_ROW_KEY_COLUMNS).alias("row")
    )
    return doc_keys.join(leaks_by_doc, "row", "left").select(
        "row.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        F.zeroifnull(-F.col("best.shortfall")).alias("coverage"),
        "best.reparameterised",
        "row.text_hash",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows flagged by `detect_contamination`, keeping all columns."""
    results = detect_contamination(docs, benchmark, id_col=id_col, text_col=text_col)
    return semi_join_docs(docs, results.where(~F.col("contaminated")), id_col, text_col)


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(arrays)))


def _is_consistent_mapping(slots: Column, key_field: str) -> Column:
    """Check per group that slots with the same ``key_field`` (values or fillers) also agree on the other field."""
    pairs = F.transform(slots, lambda slot: F.xxhash64(slot["values"], slot["fillers"]))
    return F.size(_collect_array_union(slots[key_field])) == F.size(
        _collect_array_union(pairs)
    )


def _windows(
    texts: DataFrame, widths: Iterable[int], template_filter: BitFilter | None = None
) -> DataFrame:
    """Extract the template windows of ``texts``.

    With ``template_filter``, return the windows of all ``widths`` that pass the filter, pruning the join input.
    Without it, return each text's windows at the largest width that fits.
    """
    widths = sorted(widths)

    def extract_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        may_match = template_filter.tester() if template_filter else None
        for chunk in iter_text_chunks(batches):
            kinds, values, offsets = _canonical_tokens(chunk["text"])
            lengths = np.diff(offsets)
            for width in widths:
                starts = valid_window_starts(offsets, width)
                templates = _template_hashes(kinds, values, width)[starts]
                text_indices = np.repeat(
                    np.arange(len(lengths)), np.maximum(lengths - width + 1, 0)
                )
                mask = (
                    may_match(templates)
                    if may_match
                    else np.minimum(lengths[text_indices], widths[-1]) == width
                )
                starts = starts[mask]
                text_indices = text_indices[mask]
                token_indices = (starts[:, None] + np.arange(width)).ravel()
                bounds = np.arange(0, len(token_indices) + 1, width, dtype=np.int32)
                yield pa.record_batch(
                    {
                        "id": chunk["doc_id"].take(text_indices),
                        "text_hash": chunk["text_hash"].take(text_indices),
                        "n_tokens": lengths[text_indices],
                        "at": starts - offsets[text_indices],
                        "template": templates[mask].view(np.int64),
                        "kinds": pa.ListArray.from_arrays(bounds, kinds[token_indices]),
                        "values": pa.ListArray.from_arrays(
                            bounds, values[token_indices].view(np.int64)
                        ),
                    }
                )

    return with_text_hash(texts).mapInArrow(extract_windows, _WINDOW_SCHEMA)


def _canonical_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's kind, the hash of its case-folded value, and the token offset of each text."""
    words = EncodedWords(texts)
    lines = b"\n".join([*words.vocabulary.to_pylist(), b""]).decode(errors="replace")
    raw_tokens = _TOKEN_PATTERN.findall(unicodedata.normalize("NFKC", lines))
    tokens = pa.array(raw_tokens, pa.string())
    is_word_end = np.asarray(pc.equal(tokens, "\n"))
    tokens = tokens.filter(~is_word_end)
    token_counts = np.diff(np.flatnonzero(is_word_end), prepend=-1) - 1
    values = hash_all(" ".join(raw_tokens).casefold().encode().split())

    is_name = pc.utf8_is_title(tokens)
    is_number = pc.utf8_is_decimal(pc.utf8_slice_codeunits(tokens, 0, 1))
    kinds = np.select(
        [np.asarray(is_name), np.asarray(is_number)], [NAME, NUMBER], WORD
    ).astype(np.int8)
    lexicon_indices = pd.Index(hash_all(list(_KIND_BY_WORD))).get_indexer(values)
    kinds[lexicon_indices >= 0] = np.array(list(_KIND_BY_WORD.values()))[
        lexicon_indices[lexicon_indices >= 0]
    ]
    token_indices, offsets = expand_codes(
        np.arange(len(tokens)), token_counts, words.codes, words.offsets
    )
    return kinds[token_indices], values[token_indices], offsets


def _is_mostly_slots(
    num_slots: np.ndarray | Column, width: int | Column
) -> np.ndarray | Column:
    return 2 * num_slots > width + 2


def _template_hashes(kinds: np.ndarray, values: np.ndarray, width: int) -> np.ndarray:
    """Hash each window's template. All-slot windows and single-kind lists are too generic and are hashed by value."""
    placeholders = hash_all([b"", b"<number>", b"<name>", b"<unit>"])
    num_slots = max_kind_count = 0
    for kind in (NUMBER, NAME, UNIT):
        prefix_sums = sizes_to_offsets(kinds == kind)
        kind_count = prefix_sums[width:] - prefix_sums[:-width]
        num_slots = num_slots + kind_count
        max_kind_count = np.maximum(max_kind_count, kind_count)
    is_generic = _is_mostly_slots(num_slots, width) & (
        (num_slots == width) | (num_slots == max_kind_count)
    )
    templates = rolling_hashes(
        np.where(kinds == WORD, values, placeholders[kinds]), width
    )
    return np.where(is_generic, rolling_hashes(values, width), templates)
