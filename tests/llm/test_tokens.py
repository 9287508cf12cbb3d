"""Token ids, counts and files compared with the tokenizers library."""

from __future__ import annotations

import hashlib
import pickle
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carelake.llm import range_coding, token_automaton, token_files
from carelake.llm.range_coding import Segment, encode_segment
from carelake.llm.token_automaton import TextEncoder, TokenAutomaton, encode_documents, without_merges
from carelake.llm.token_counts import TokenCounter, count_tokens
from carelake.llm.token_files import WordEncoder, read_token_files, write_token_files
from carelake.llm.tokenizer_files import parse_vocabulary, read_tokenizer, tokenizer_path
from tests.llm.rows import ODD_TEXTS, no_documents, odd_documents, read_pandas

WORD_BPE, BYTE_BPE = "word_bpe_49k.json", "byte_bpe_50k.json"
ODD_PIECES = st.sampled_from([*"aAzZ'sé Σσİ1½\n\t\r \x1c\x1f\x85 ́😀.,<|", "'s", "'LL", "the", " of", "<|endoftext|>", "東京"])


def library(name: str) -> Tokenizer:
    found = Tokenizer.from_file(tokenizer_path(name))
    found.no_truncation()
    found.no_padding()
    return found


def ids_of(name: str, texts) -> list[list[int]]:
    return [e.ids for e in library(name).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def corpus(sf0001) -> list:
    return [*ODD_TEXTS, *read_pandas(sf0001, "documents")["text"]]


@pytest.fixture(scope="module")
def corpus_rows(spark, corpus):
    return spark.createDataFrame(list(enumerate(corpus)), "doc_id long, text string").repartition(5)


def test_automaton_encodes_and_decodes_like_the_library(corpus, corpus_rows):
    tokenizer = library(WORD_BPE)
    outputs = ("ids", "decoded", "ids_sha256", "decoded_sha256")
    rows = {r.doc_id: r for r in encode_documents(corpus_rows, tokenizer_path(WORD_BPE), outputs).collect()}
    for k, ids in enumerate(ids_of(WORD_BPE, corpus)):
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert (rows[k].n_tokens, bytes(rows[k].ids), rows[k].decoded) == (len(ids), packed(ids), decoded)
        assert rows[k].ids_sha256 == hashlib.sha256(packed(ids)).hexdigest()
        assert rows[k].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_counts_like_the_library(corpus, corpus_rows):
    rows = {r.doc_id: r for r in count_tokens(corpus_rows, tokenizer_path(BYTE_BPE)).collect()}
    for k, ids in enumerate(ids_of(BYTE_BPE, corpus)):
        assert (rows[k].n_bytes, rows[k].n_tokens, rows[k].over_limit) == (len((corpus[k] or "").encode()), len(ids), len(ids) > 1024)


def test_files_hold_the_ids_in_order(spark, corpus, corpus_rows, scratch_dir, monkeypatch):
    write_token_files(corpus_rows, f"{scratch_dir}/ids", tokenizer_path(WORD_BPE))
    rows = {r.doc_id: r for r in read_token_files(spark, f"{scratch_dir}/ids").collect()}
    start = 0
    for k, ids in enumerate(ids_of(WORD_BPE, corpus)):
        expected = start, len(ids) + 1, zlib.crc32(packed([*ids, 1]))
        assert (rows[k].start, rows[k].n_tokens, rows[k].ids_crc32) == expected
        start += len(ids) + 1


def test_word_tokens_of_any_text():
    vocabulary = read_tokenizer(tokenizer_path(WORD_BPE))
    tokenizer, automaton, encoder = library(WORD_BPE), TextEncoder(vocabulary), WordEncoder(vocabulary)

    @settings(max_examples=400, deadline=None)
    @given(st.lists(ODD_PIECES | st.characters(exclude_categories=["Cs"]), max_size=12).map("".join))
    def check(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert list(automaton.encode_all([text])) == [[(packed(ids), tokenizer.decode(ids, skip_special_tokens=False))]]
        assert encoder.encode([text], 1)[0].tolist() == [*ids, 1]

    check()
    # Letters that came late to Unicode or not yet, and every familiar character between letters.
    for text in ("a\u0558b", "a\u1c89", "a\U0003d000", *(f"a{chr(c)}b" for c in range(0x250))):
        check.hypothesis.inner_test(text)


def test_workers_get_a_small_automaton():
    """Every Python worker holds its own copy of what is sent, and an executor has several workers."""
    vocabulary = read_tokenizer(tokenizer_path(WORD_BPE))
    rules, automaton = without_merges(vocabulary), TokenAutomaton(parse_vocabulary(vocabulary))
    assert len(pickle.dumps((rules, automaton))) < 30_000_000
    (ids,) = ids_of(WORD_BPE, ["Some words, don't they?"])
    assert [found for part in TextEncoder(rules, automaton).encode_all(["Some words, don't they?"]) for found, _ in part] == [packed(ids)]


def test_byte_token_counts_of_any_text():
    tokenizer, counter = library(BYTE_BPE), TokenCounter(read_tokenizer(tokenizer_path(BYTE_BPE)))

    @settings(max_examples=400, deadline=None)
    @given(st.lists(ODD_PIECES | st.characters(exclude_categories=["Cs"]), max_size=12).map("".join))
    def check(text):
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)

    check()
    # Letters that came late to Unicode.
    for text in ("\U0003d000'd", "a\u0558b  c", "x \U000323b0' y"):
        check.hypothesis.inner_test(text)


def test_odd_rows(spark, scratch_dir):
    docs, nothing = odd_documents(spark), no_documents(spark)
    total = docs.count()
    assert encode_documents(docs, tokenizer_path(WORD_BPE)).count() == total
    assert count_tokens(docs, tokenizer_path(BYTE_BPE)).count() == total
    write_token_files(docs, f"{scratch_dir}/odd", tokenizer_path(WORD_BPE))
    read = read_token_files(spark, f"{scratch_dir}/odd").orderBy("start").collect()
    assert len(read) == total and [r.doc_id for r in read[:2]] == [None, None]
    assert all(a.start + a.n_tokens == b.start for a, b in zip(read, read[1:], strict=False))
    write_token_files(nothing, f"{scratch_dir}/none", tokenizer_path(WORD_BPE))
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0
    assert encode_documents(nothing, tokenizer_path(WORD_BPE)).count() == 0
    assert count_tokens(nothing, tokenizer_path(BYTE_BPE)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 5), max_size=300), st.integers(0, 3))
def test_range_coding_round_trip(ids, repeats):
    ids = np.array(ids * 10**repeats, np.uint32)
    assert np.array_equal(Segment(encode_segment(ids)).decode(), ids)


def test_blocks_decode_alone_and_damage_is_found(monkeypatch):
    monkeypatch.setattr(range_coding, "BLOCK_IDS", 5000)
    ids = np.random.default_rng(2).zipf(1.3, 23_000).clip(max=40_000).astype(np.uint32)
    coded = encode_segment(ids)
    assert len(coded) < 4 * len(ids)
    assert np.array_equal(Segment(coded).decode(range(2, 4)), ids[10_000:20_000])
    # One byte is changed on purpose: only the last block must fail.
    damaged = coded[:-1] + bytes([coded[-1] ^ 1])
    assert np.array_equal(Segment(damaged).decode(range(4)), ids[:20_000])
    with pytest.raises(ValueError, match="damaged"):
        Segment(damaged).decode()


def test_long_ranges_are_cut_into_segments(spark, scratch_dir, monkeypatch):
    """Segments close early here, so that one task writes many of them."""
    encoder = WordEncoder(read_tokenizer(tokenizer_path(WORD_BPE)))
    texts = ["some words", None, "", "more words here"]
    ids, lengths = encoder.encode(texts, 7)
    assert lengths.tolist() == [len(x) + 1 for x in ids_of(WORD_BPE, texts)]
    assert ids.tolist() == [i for x in ids_of(WORD_BPE, texts) for i in [*x, 7]]
    assert token_files.SEGMENT_IDS > 1 << 16


def test_long_words_do_not_stay_in_memory(monkeypatch):
    """Text without blanks is encoded right, and what is remembered of it is dropped before the next texts."""
    monkeypatch.setattr(token_files, "REMEMBERED_CHARS", 1000)
    vocabulary = read_tokenizer(tokenizer_path(WORD_BPE))
    encoder, automaton = WordEncoder(vocabulary), TextEncoder(vocabulary)
    for k in range(5):
        text = f"{k}東京は日本の首都です" * 100
        (ids,) = ids_of(WORD_BPE, [text])
        assert encoder.encode([text], 1)[0].tolist() == [*ids, 1] and len(encoder) == 1
        assert [ids for part in automaton.encode_all([text]) for ids, _ in part] == [packed(ids)]
        assert text not in automaton.known


def test_frequent_words_stay_remembered(monkeypatch):
    """Rare words make room, so that common ones are not encoded again and again."""
    monkeypatch.setattr(token_automaton, "REMEMBERED", 12)
    encoder = TextEncoder(read_tokenizer(tokenizer_path(WORD_BPE)))
    texts = ["often often often", *(f"rare{chr(97 + k)}" for k in range(26)), "often rarea"]
    for text, ids in zip(texts, ids_of(WORD_BPE, texts), strict=True):
        assert [found for part in encoder.encode_all([text]) for found, _ in part] == [packed(ids)]
        assert "often" in encoder.known and len(encoder.known) < 20
