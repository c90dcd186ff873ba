import random

import duckdb
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.llm import byte_bpe
from moodmill.llm.queries import BYTE_RANKS
from moodmill.llm.vocabularies import vocabulary_path
from tests.llm.corpora import to_multiset, documents, edge_case_rows, prose

# One-, two- and three-byte whitespace, plus other characters that the split pattern special-cases.
EDGE_CASE_CHARS = " \n\t\x1c\x85\u1680\u2003\u3000'sdle1.é"


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_encoder(ranks: dict[bytes, int]):
    encoder = byte_bpe.Encoder(
        duckdb.connect(config={"threads": 1}), ranks, byte_bpe.build_merge_table(ranks)
    )
    return lambda texts: encoder.encode(texts).to_pylist()


@pytest.fixture(scope="module")
def both_encoders():
    ranks = byte_bpe.read_ranks(vocabulary_path(BYTE_RANKS))
    return make_encoder(ranks), make_tiktoken_encoding(ranks)


@pytest.mark.parametrize("file", [BYTE_RANKS, "byte_bpe_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, file):
    path = vocabulary_path(file)
    rows = edge_case_rows() + [(20, prose(random.Random(0), 500_000))]
    encode = make_tiktoken_encoding(byte_bpe.read_ranks(path)).encode_ordinary
    actual = byte_bpe.encode(documents(spark, rows), path, round_trip=True).collect()
    assert to_multiset(actual) == to_multiset(
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs", "Cn"]))
        | st.text(EDGE_CASE_CHARS),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(both_encoders, texts):
    encode, reference = both_encoders
    assert encode(texts) == [reference.encode_ordinary(text) for text in texts]


def test_encoding_matches_tiktoken_for_very_long_words(both_encoders):
    encode, reference = both_encoders
    rng = random.Random(0)
    words = [
        "a" * 200_001,
        "-" * 5003,
        " " * 3000,
        "语言" * 900,
        "ab" * 700 + "=" * 999,
    ]
    words.append(prose(rng, 600).replace(" ", ""))
    assert encode(words) == [reference.encode_ordinary(word) for word in words]


def test_merges_one_pair_at_a_time_and_skips_merging_for_whole_tokens():
    # Synthetic vocabulary: one merge creates a pair with a lower rank than its own, and no merge produces "xyz".
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aba": 256,
        b"ab": 257,
        b"xyz": 258,
    }
    texts = ["abab", "xyz", "xyzz", "ab" * 701]
    assert make_encoder(ranks)(texts) == [
        make_tiktoken_encoding(ranks).encode_ordinary(text) for text in texts
    ]
    assert make_encoder(ranks)(texts[:2]) == [[256, ord("b")], [258]]


def test_word_cache_eviction_does_not_change_token_ids(both_encoders, monkeypatch):
    encode, reference = both_encoders
    monkeypatch.setattr(byte_bpe, "_CACHED_WORDS", 10)
    for text in (prose(random.Random(seed), 50) for seed in range(3)):
        assert encode([text]) == [reference.encode_ordinary(text)]


def test_decodes_stored_ids_and_returns_null_for_unknown_ids(spark, both_encoders):
    ids = both_encoders[1].encode_ordinary("Grüße 😀")
    rows = [
        (1, ids),
        (1, ids[::-1]),
        (None, None),
        (3, []),
        (4, [5, 10**6]),
        (5, [None, 5]),
    ]
    decoded_df = byte_bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"),
        vocabulary_path(BYTE_RANKS),
    )
    decoded_reversed = both_encoders[1].decode_bytes(ids[::-1])
    expected = [
        (1, "Grüße 😀".encode()),
        (1, decoded_reversed),
        (None, b""),
        (3, b""),
        (4, None),
        (5, None),
    ]
    assert to_multiset(decoded_df.collect()) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    encoded_df = byte_bpe.encode(documents(spark, []), vocabulary_path(BYTE_RANKS))
    assert byte_bpe.decode(encoded_df, vocabulary_path(BYTE_RANKS)).collect() == []


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(RuntimeError, match="TOKENIZER_DIR"):
        vocabulary_path(BYTE_RANKS)
