"""Tokenise batches of text into integer arrays so that tasks avoid per-token Python loops."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from panelcast.llm.batches import (
    lengths_to_offsets,
    pack_binary_column,
    concat_ranges,
    unpack_binary_column,
)

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_TERM_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens: ``codes[bounds[i]:bounds[i + 1]]`` holds the ``vocabulary`` indices of text ``i``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 128-bit hash of each token, as two rows of 64-bit values."""
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                self.vocabulary.cast(pa.binary()).to_numpy(False),
            )
        )
        return np.frombuffer(digests, "<u8").reshape(-1, 2).T.take(self.codes, axis=1)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and text index of every sliding window of ``width`` tokens within one text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], window_counts), np.repeat(
            np.arange(len(window_counts)), window_counts
        )


def split_words(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Split on ASCII whitespace without normalising. Null texts produce no tokens."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    trimmed = pc.ascii_trim_whitespace(texts)
    token_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = token_lists.flatten().dictionary_encode()
    counts = pc.fill_null(token_lists.value_lengths(), 0).to_numpy()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)
    )


def split_terms(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Lowercase A-Z and split on non-alphanumeric ASCII characters. Null texts produce no tokens."""
    data, offsets = unpack_binary_column(texts, np.uint8)
    normalized = np.frombuffer(data.tobytes().translate(_TERM_BYTES), np.uint8)
    return split_words(pack_binary_column(normalized, offsets).view(pa.string()))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit values using the SplitMix64 multipliers."""
    mixed = left * np.uint64(0xBF58476D1CE4E5B9)
    mixed += right
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values by recursively combining hashes of half-width windows."""
    if width == 1:
        return hashes
    shift = width // 2
    half_window_hashes = window_hashes(hashes, width - shift)
    return combine(half_window_hashes[:-shift], half_window_hashes[shift:])


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by windows of ``width`` beginning at ``starts``."""
    coverage_deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        starts + width, minlength=size + 1
    )
    return np.cumsum(coverage_deltas[:size]) > 0
