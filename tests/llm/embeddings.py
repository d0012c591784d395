"""Small synthetic embedding datasets for tests."""

from __future__ import annotations

import math

import numpy as np

SCHEMA = "vec_id long, embedding array<double>, label int"

Row = tuple[int | None, list[float | None] | None, int | None]


def clustered(count: int, dimensions: int, spread: float = 0.5) -> list[Row]:
    """Generate embeddings around five centroids, with three labels assigned independently of the clusters."""
    rng = np.random.default_rng(count)
    centroids = rng.normal(0, 0.2, (5, dimensions))
    return [
        (
            n,
            (centroids[n % 5] + rng.normal(0, 0.2 * spread, dimensions)).tolist(),
            n % 3,
        )
        for n in range(count)
    ]


def make_edge_case_rows(dimensions: int) -> list[Row]:
    """Build embedding rows that cover edge cases.

    Includes nulls in every column; invalid, empty, short and large-magnitude vectors; ties;
    a duplicate row; and a duplicate ID.
    """
    base = [0.25] * dimensions
    invalid = [
        None,
        *(
            [bad_value, *base[1:]]
            for bad_value in (None, math.nan, math.inf, -math.inf, 1e300)
        ),
    ]
    valid = [
        [],
        base[:3],
        [0.0] * dimensions,
        [-0.001] * dimensions,
        [1e5 + 1 / 256] * dimensions,
        *[base] * 9,
    ]
    rows = [
        (9000 + n, vector, n % 2)
        for n, vector in enumerate(invalid + valid + valid[4:5])
    ]
    return [*rows, rows[-2], (9020, base[:5], 1), (None, base, 0), (9100, base, None)]


def integers(embedding: list[float | None] | None) -> list[int] | None:
    """Quantize an embedding to integers, or return None if it is invalid."""
    if embedding is None or not all(x is not None and abs(x) < 1e6 for x in embedding):
        return None
    return [math.floor(256 * x) for x in embedding]
