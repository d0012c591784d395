"""Per-task numerical routines for the Jaccard join: shingling, MinHash, Bayesian pruning and exact similarity."""

from __future__ import annotations

import dataclasses
import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.batches import lengths_to_offsets, concat_ranges, find_run_bounds
from panelcast.llm.words import combine, split_words, window_hashes

SIGNATURE_TYPE = "<u2"
COLUMNS_PER_PRODUCT = 2048


def shingle_hashes(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every shingle of ``width`` lowercased words, and the offsets delimiting each text.

    A text with fewer words is padded to a single shingle, and a text without words produces none.
    """
    words = split_words(texts)
    hashes = dataclasses.replace(
        words, vocabulary=pc.utf8_lower(words.vocabulary)
    ).hashes()[0]
    padded = dataclasses.replace(
        words,
        bounds=lengths_to_offsets(np.maximum(words.counts, width) * (words.counts > 0)),
    )
    padded_hashes = np.zeros(padded.bounds[-1], dtype=np.uint64)
    padded_hashes[concat_ranges(padded.bounds[:-1], words.counts)] = hashes
    starts, text_ids = padded.windows(width)
    return window_hashes(padded_hashes, width)[starts], np.searchsorted(
        text_ids, np.arange(len(texts) + 1)
    )


def compute_signatures(
    shingles: np.ndarray, starts: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Compute ``n_hashes`` MinHash values, reduced to 16 bits, for each non-empty set beginning at ``starts``."""
    hashes = (shingles >> 32).astype(np.uint32) | 1
    multipliers = (
        combine(np.arange(n_hashes, dtype=np.uint64), np.uint64(1)).astype(np.uint32)
        | 1
    )
    permuted = np.empty_like(hashes)
    min_hashes = np.empty((n_hashes, len(starts)), dtype=np.uint32)
    for multiplier, row in zip(multipliers, min_hashes):
        np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts, out=row
        )
    return (combine(min_hashes.T.astype(np.uint64), np.uint64(0)) >> 48).astype(
        SIGNATURE_TYPE
    )


def min_required_matches(n_compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum matches out of ``n_compared`` for which P(similarity >= threshold) is at least ``tolerance``.

    Under a uniform prior, the posterior similarity after m matches out of n is Beta(m + 1, n - m + 1). Its tail above t
    equals the probability of at most m successes in n + 1 trials with success probability t.
    """
    trials = n_compared + 1
    pmf = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(trials)
    )
    return next(
        (m for m, tail in enumerate(itertools.accumulate(pmf)) if tail >= tolerance),
        n_compared,
    )


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    pruning_steps: list[tuple[int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of signature rows that pass every (values compared, minimum matches) pruning step."""
    matches = np.zeros(len(left), dtype=np.int32)
    start = 0
    for end, min_matches in pruning_steps:
        matches += (signatures[left, start:end] == signatures[right, start:end]).sum(
            axis=1, dtype=np.int32
        )
        mask = matches >= min_matches
        left = left[mask]
        right = right[mask]
        matches = matches[mask]
        start = end
    return left, right


def exact_jaccard_similarities(
    shingles: np.ndarray, offsets: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Compute pairwise Jaccard similarities between the ``left`` and ``right`` sets using incidence matrix products."""
    n_sets = len(offsets) - 1
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(n_sets), np.diff(offsets))[order]
    distinct_idx = find_run_bounds(shingles, set_ids)[:-1]
    set_ids = set_ids[distinct_idx]
    doc_freqs = np.diff(find_run_bounds(shingles[distinct_idx]))
    sizes = np.bincount(set_ids, minlength=n_sets)

    set_ids = set_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    col_offsets = lengths_to_offsets(doc_freqs)
    intersections = np.zeros((len(sizes[left]), len(sizes[right])))
    for start in range(0, len(doc_freqs), COLUMNS_PER_PRODUCT):
        chunk = doc_freqs[start : start + COLUMNS_PER_PRODUCT]
        incidence = np.zeros((n_sets, len(chunk)), dtype=np.float32)
        incidence[
            set_ids[col_offsets[start] : col_offsets[start + len(chunk)]],
            np.repeat(np.arange(len(chunk)), chunk),
        ] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (sizes[left, None] + sizes[None, right] - intersections)


def least_connected(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given the edges (``left``, ``right``)."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
