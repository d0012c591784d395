"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "version row node bucket digest size count start offset block lines removed identity unit a.b".split()


def make_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate ``num_words`` pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def make_word(word_id: int) -> str:
    """Map an integer to a lowercase pseudo-word."""
    return "".join(
        "bdfgklmnps"[int(digit)] + "aeiou"[pos % 5]
        for pos, digit in enumerate(f"{word_id:03}")
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[pos : pos + num_removed] = [make_word(rng.randrange(10**6))] * num_added
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_docs() -> list[Doc]:
    """Build documents with null, empty, blank, unusual and very long text, a duplicate row, and duplicate and null IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "ÉCOLE 学校 　 \U0001f600 \x00 İß x\r\n\n  <|endoftext|> it's 1,000.50"),
        (9005, make_text(9005, 40_000)),
        (9006, "x" * 70_000),
        (9007, make_text(9007, 70)),
        (9007, make_text(9007, 70)),
        (9007, make_text(9008, 70)),
        (None, make_text(9009, 70)),
    ]


def create_partitioned_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with up to three partitions and an extra column for each of ``CONFLICTING_COLUMN_NAMES``."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, in a deterministic order for comparison."""
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by ``repr`` so that the sort is null-safe."""
    return sorted(rows, key=repr)


def find_connected_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> dict[Hashable, set]:
    """Map each node in ``edges`` to its connected component, including the node itself."""
    components: dict[Hashable, set] = defaultdict(set)
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b] | {a, b}
            components.update(dict.fromkeys(merged, merged))
    return components


def run_duckdb_query(query: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query against the ``documents`` and ``benchmark`` tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()
