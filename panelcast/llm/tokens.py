"""Tokenization from a ``tokenizers`` definition file, encoding each distinct word once when that gives the same IDs."""

from __future__ import annotations

import functools
import itertools
import os
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, decoders, pre_tokenizers

from panelcast.llm.batches import pack_binary_column, unpack_binary_column

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = "<u4"
ID_BYTES = 4

# Bytes of text per ``Encoder.encode`` call. Larger batches have a lower proportion of distinct words.
ENCODER_BYTES = 16 << 20

# Approximate size limit of an encoder's token ID cache. It holds the first words seen, which include the frequent ones.
KNOWN_WORD_BYTES = 4 << 20

# Latin, Greek or Cyrillic letters with an optional leading space, which a byte-level pre-tokenizer does not split.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ʯΑ-ΡΣ-ϵЀ-ҁ]+$"


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Broadcast a tokenizer definition to the executors. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    definition_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return spark.sparkContext.broadcast(definition_path.read_text(encoding="utf-8"))


def _word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that no byte-level token spans: text boundaries, and where whitespace, '.' or ',' ends a word."""
    # Lookup table for the second-to-last byte of every non-ASCII whitespace character.
    multibyte_space_lookup = np.isin(np.arange(256), (0x80, 0x81, 0x9A, 0xC2))
    second_prev_byte = data[:-2]
    prev_byte = data[1:-1]
    byte = data[2:]
    after_word = (prev_byte > ord(" ")) & ~(
        (prev_byte > 127) & multibyte_space_lookup[second_prev_byte]
    )
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    is_start = np.zeros(len(data) + 1, dtype=bool)
    is_start[2:-1] = after_word & ((byte == ord(" ")) | (byte == ord("\n")))
    is_start[2:-1] |= after_letter & ((byte == ord(".")) | (byte == ord(",")))
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)


def _to_byte_alphabet(data: np.ndarray) -> str:
    """Map bytes to the byte-level alphabet: printable Latin-1 is unchanged, and the rest maps to U+0100 onward."""
    alphabet = np.arange(256, dtype="<u2")
    is_remapped = ~np.isin(
        alphabet, [ord(char) for char in pre_tokenizers.ByteLevel.alphabet()]
    )
    alphabet[is_remapped] = 256 + np.arange(is_remapped.sum())
    return alphabet[data].tobytes().decode("utf-16-le")


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.rstrip or token.single_word or set(token.content) & set(" \n.,")
            for token in added_tokens
        )
    )


class Encoder:
    """Batch encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)`` but is several times faster.

    For byte-level tokenizers, texts are split into words and each distinct word is tokenized once. Results are cached
    across calls, so any tokens must be added before the first call. Other tokenizer types encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    @functools.cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, loaded lazily so that empty partitions skip the loading cost."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the model's word cache: it outlives the model, so a reused worker would leak memory with each task.
        if _is_byte_level(tokenizer) and hasattr(tokenizer.model, "_resize_cache"):
            tokenizer.model._resize_cache(0)
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offsets that delimit each text. Null texts produce no tokens."""
        data, text_offsets = unpack_binary_column(texts, np.uint8)
        if not _is_byte_level(self.tokenizer):
            return self._encode_each(
                pack_binary_column(data, text_offsets).view(pa.string()),
                [False] * len(texts),
            )
        starts = _word_starts(data, text_offsets)
        words = pack_binary_column(data, starts).view(pa.string()).dictionary_encode()
        ids, id_offsets = unpack_binary_column(
            self._word_ids(words.dictionary).take(words.indices), ID_TYPE
        )
        return ids, id_offsets[np.searchsorted(starts, text_offsets)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Decode the output of ``encode``, keeping special tokens. Any tokens must be added before the first call."""
        if not isinstance(self.tokenizer.decoder, decoders.ByteLevel):
            sequences = (
                ids[start:end].tolist() for start, end in itertools.pairwise(bounds)
            )
            return [
                self.tokenizer.decode(sequence, skip_special_tokens=False)
                for sequence in sequences
            ]
        data, token_offsets = unpack_binary_column(
            self._token_bytes.take(ids), np.uint8
        )
        spans = itertools.pairwise(token_offsets[bounds].tolist())
        return [
            data[start:end].tobytes().decode(errors="replace") for start, end in spans
        ]

    @functools.cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token ID to raw bytes for a byte-level vocabulary."""
        char_to_byte = {
            char: byte for byte, char in enumerate(_to_byte_alphabet(np.arange(256)))
        }
        vocabulary = self.tokenizer.get_vocab()
        token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
        return pa.array(token_bytes, pa.large_binary())

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the packed token IDs for each of the given distinct words, tokenizing only cache misses."""
        indices = (
            pc.fill_null(pc.index_in(words, self._known_words), -1).to_numpy().copy()
        )
        is_new = indices < 0
        new_words = words.filter(is_new)
        is_plain = pc.match_substring_regex(new_words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        new_ids = pack_binary_column(*self._encode_each(new_words, is_plain.tolist()))
        indices[is_new] = len(self._known_ids) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._known_ids, new_ids])
        if self._known_words.nbytes + new_words.nbytes + ids.nbytes <= KNOWN_WORD_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(indices)

    def _encode_each(
        self, texts: pa.Array, plain_mask: list[bool]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text. Plain words go directly to the model to skip offset tracking, two thirds of the runtime."""
        data, offsets = unpack_binary_column(texts, np.uint8)
        byte_level_text = _to_byte_alphabet(data)
        tokenize = self.tokenizer.model.tokenize
        ids, id_offsets = array("I"), array("q", [0])
        for start, end, is_plain in zip(
            offsets[:-1].tolist(), offsets[1:].tolist(), plain_mask
        ):
            if is_plain:
                ids.fromlist(
                    [token.id for token in tokenize(byte_level_text[start:end])]
                )
            else:
                ids.fromlist(
                    self.tokenizer.encode(
                        data[start:end].tobytes().decode(), add_special_tokens=False
                    ).ids
                )
            id_offsets.append(len(ids))
        return np.asarray(ids, ID_TYPE), np.asarray(id_offsets)
