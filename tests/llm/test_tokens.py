"""Tests for encoding and decoding against the underlying tokenizer."""

from __future__ import annotations

import multiprocessing
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import tokens
from panelcast.llm.batches import lengths_to_offsets, release_memory
from panelcast.llm.tokens import DEFAULT_TOKENIZER, Encoder


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoder(request: pytest.FixtureRequest) -> Encoder:
    encoder = Encoder(
        Path(os.environ["TOKENIZER_DIR"], request.param).read_text(encoding="utf-8")
    )
    encoder.tokenizer.add_special_tokens(["<|added|>", "<学 校>"])
    return encoder


@settings(deadline=None)
@given(st.data())
def test_decode_matches_tokenizer_for_arbitrary_id_sequences(encoder, data):
    vocab_size = encoder.tokenizer.token_to_id("<学 校>") + 1
    ids = (
        st.integers(0, 255)
        | st.integers(0, vocab_size - 1)
        | st.integers(vocab_size - 3, vocab_size - 1)
    )
    sequences = data.draw(st.lists(st.lists(ids, max_size=8), max_size=4))
    decoded = encoder.decode(
        np.array(sum(sequences, []), dtype=np.int32),
        lengths_to_offsets(list(map(len, sequences))),
    )
    assert decoded == [
        encoder.tokenizer.decode(sequence, skip_special_tokens=False)
        for sequence in sequences
    ]


def record_tokenised_words(
    batches: list[list[str]], monkeypatch: pytest.MonkeyPatch
) -> list[str]:
    """Return the words one encoder tokenises across batches, asserting that each batch's IDs match the tokenizer's."""
    encoder = Encoder(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text(encoding="utf-8")
    )
    encode_each = encoder._encode_each
    tokenised_words = []

    def encode_each_spy(
        words: pa.Array, is_plain: list[bool]
    ) -> tuple[np.ndarray, np.ndarray]:
        tokenised_words.extend(words.to_pylist())
        return encode_each(words, is_plain)

    monkeypatch.setattr(encoder, "_encode_each", encode_each_spy)
    for texts in batches:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected
    return tokenised_words


def test_each_word_is_tokenised_once_across_small_batches(monkeypatch):
    batches = [["one two 学校"], ["one 学校 three", ""], [], ["one two three"]]
    assert record_tokenised_words(batches, monkeypatch) == [
        "one",
        " two",
        " 学校",
        " three",
    ]


def test_words_exceeding_cache_limit_are_tokenised_again(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_WORD_BYTES", 100)
    long_word = " " + "long" * 50
    batches = [["one two"], ["one" + long_word], ["one two" + long_word]]
    assert record_tokenised_words(batches, monkeypatch) == [
        "one",
        " two",
        long_word,
        long_word,
    ]


def memory_after_tasks(tasks: int) -> list[int]:
    """Return private resident memory in bytes at the start and after each task, using a new encoder per task."""

    def get_private_rss() -> int:
        release_memory()
        _, resident_pages, shared_pages, *_ = map(
            int, Path("/proc/self/statm").read_text().split()
        )
        return (resident_pages - shared_pages) * os.sysconf("SC_PAGE_SIZE")

    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text(
        encoding="utf-8"
    )
    texts = pa.array(
        [
            " ".join(map(str, range(10**8, 10**8 + 12_000))).translate(
                dict(enumerate("abcdefghij", 48))
            )
        ]
    )
    rss_samples = [get_private_rss()]
    for _ in range(tasks):
        Encoder(tokenizer_json).encode(texts)
        rss_samples.append(get_private_rss())
    return rss_samples


def test_worker_does_not_leak_tokenizer_memory():
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        rss_samples = pool.apply(memory_after_tasks, [10])
    assert rss_samples[-1] - rss_samples[0] < 25 << 20
    assert rss_samples[-1] - rss_samples[2] < 8 << 20
