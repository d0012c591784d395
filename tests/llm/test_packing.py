"""Tests that sequence packing preserves the tokenizer's token IDs exactly."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import jobs
from panelcast.llm.packing import (
    Piece,
    harmonic_bin_pack,
    pack_sequences,
    piece_lengths,
)
from panelcast.llm.tokens import DEFAULT_TOKENIZER, Encoder
from tests.llm.corpora import create_partitioned_df, make_edge_case_docs, make_text

FRAGMENTS = [
    *" \n\t\r.,'aZé1\x85\xa0 　 学\U0001f600ЖΩ×",
    "'s",
    "'ll",
    "  ",
    "word",
    "<|endoftext|>",
]


def load(filename: str) -> Encoder:
    return Encoder(
        Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")
    )


@pytest.fixture(scope="module")
def encoder():
    return load(DEFAULT_TOKENIZER)


def get_token_ids(encoder: Encoder, text: str | None) -> list[int]:
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == [
        get_token_ids(encoder, text) for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_tokenization():
    other_encoder = load("word_bpe_49k.json")
    text = "Two  Words, and\nmore."
    assert other_encoder.encode(pa.array([text]))[0].tolist() == get_token_ids(
        other_encoder, text
    )


def test_piece_is_split_only_when_below_min_fill():
    assert list(piece_lengths(2748, 1024, min_fill=0)) == [1024, 1024, 700]
    assert list(piece_lengths(2748, 1024, min_fill=0.9)) == [1024, 1024, 512, 188]
    assert all(
        sum(piece_lengths(length, 100, min_fill=1)) == length
        for length in range(1, 300)
    )


def test_class_k_bins_hold_k_pieces_and_leftovers_share_bins():
    pieces = [
        Piece(None, 0, length, length, b"") for length in (5, 4, 7, 6, 4, 3, 4, 5, 2, 4)
    ]
    bins = [
        [piece.length for piece in packed_bin]
        for packed_bin in harmonic_bin_pack(pieces, capacity=12)
    ]
    assert bins == [[7], [5, 6], [4, 4, 4], [5, 4, 3], [2]]


@given(st.lists(st.integers(1, 24), max_size=60))
def test_bins_match_reference_harmonic_packing_with_first_fit_leftovers(lengths):
    pieces = [
        Piece(doc_id, 0, length, length, b"") for doc_id, length in enumerate(lengths)
    ]
    full_bins, leftovers, shared_bins = [], [], []
    for k in range(1, 25):
        class_pieces = [
            piece for piece in pieces if 24 / (k + 1) < piece.length <= 24 / k
        ]
        n_packed = len(class_pieces) - len(class_pieces) % k
        full_bins += [
            class_pieces[start : start + k] for start in range(0, n_packed, k)
        ]
        leftovers += class_pieces[n_packed:]
    for piece in sorted(leftovers, key=lambda piece: -piece.length):
        candidate_bins = [
            shared_bin
            for shared_bin in shared_bins
            if sum(other.length for other in shared_bin) + piece.length <= 24
        ]
        if candidate_bins:
            candidate_bins[0].append(piece)
        else:
            shared_bins.append([piece])
    assert sorted(harmonic_bin_pack(pieces, capacity=24)) == sorted(
        full_bins + shared_bins
    )


def test_packs_edge_case_rows_without_token_loss(spark, encoder):
    docs = make_edge_case_docs() + [(n, make_text(n, n * 3)) for n in range(60)]
    sequences = pack_sequences(
        create_partitioned_df(spark, docs), capacity=96, end_id=7
    ).collect()
    token_counts = Counter()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.input_ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            tokens = enumerate(ids[piece.offset : offset], piece.start)
            token_counts.update(
                (piece.doc_id, piece.doc_tokens, *token) for token in tokens
            )
        assert offset == sequence.n_tokens and ids[offset:] == [7] * (
            0 if offset.bit_count() == 1 else 96 - offset
        )
    encoded_docs = [
        (doc_id, [*get_token_ids(encoder, text), 7]) for doc_id, text in docs
    ]
    assert token_counts == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded_docs
        for token in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert pack_sequences(create_partitioned_df(spark, [])).collect() == []


def test_job_checksums_each_piece_and_limits_padding(spark, small_dir, encoder):
    docs = jobs.read_table(spark, small_dir, "documents").collect()
    tokens_by_doc = {
        doc.doc_id: np.array([*get_token_ids(encoder, doc.text), 0], "<u4")
        for doc in docs
    }
    pieces = jobs.pack_documents(spark, small_dir).collect()
    assert all(
        piece.ids_crc32
        == zlib.crc32(tokens_by_doc[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, tokens_by_doc.values()))
    assert total_tokens > 0.98 * 1024 * len({piece.sequence_id for piece in pieces})
