"""Content hashes for detecting duplicate feed rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, sha2, struct, to_json, unhex, xxhash64

from panelcast.columns import GEOGRAPHY, PANEL_KEY


def _content_columns() -> list[Column | str]:
    """Return all feed columns except row position and arrival time. Adding 0 normalizes -0.0 to 0.0."""
    return [
        *PANEL_KEY,
        "hospital",
        *GEOGRAPHY,
        *[(col(name) + 0.0).alias(name) for name in ("units", "sales")],
    ]


def line_fingerprint() -> Column:
    """Return a row's content SHA-256 as a compact deduplication key. JSON distinguishes null from any string."""
    return unhex(sha2(to_json(struct(*_content_columns())), 256))


def line_hash() -> Column:
    """Return a fast 64-bit hash of a feed row's content. Duplicates always match, but distinct rows may collide."""
    return xxhash64(*_content_columns())
