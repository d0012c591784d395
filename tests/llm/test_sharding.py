"""Tests for sharding against a sequential greedy assignment of groups to the least-loaded shard."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, lit, md5

from panelcast.llm import jobs
from panelcast.llm.sharding import assign_shards, assign_to_least_loaded, write_shards
from tests.llm.corpora import (
    create_partitioned_df,
    sort_rows,
    make_edge_case_docs,
    make_text,
)


def compute_sequential_loads(sizes: list[int], loads: list[int]) -> list[int]:
    loads = list(loads)
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def assert_valid_shard_assignment(rows: list[tuple], shards: int) -> None:
    """Assert that each group is in one shard, slots are contiguous and loads match sequential assignment.

    Each row is a (group, size, shard, slot) tuple.
    """
    group_sizes = Counter()
    loads = [0] * shards
    slots_by_shard = defaultdict(list)
    for group, size, shard, slot in rows:
        group_sizes[group] += size
        loads[shard] += size
        slots_by_shard[shard].append(slot)
    assert len({(group, shard) for group, _, shard, _ in rows}) == len(group_sizes)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert loads == compute_sequential_loads(list(group_sizes.values()), [0] * shards)


@given(
    st.lists(st.integers(0, 500), min_size=1, max_size=5),
    st.integers(1, 20),
    st.integers(1, 300),
)
def test_bulk_assignment_matches_sequential_assignment(loads, size, count):
    heap = sorted((load, shard) for shard, load in enumerate(loads))
    assigned_counts = assign_to_least_loaded(heap, size, count)
    expected = compute_sequential_loads([size] * count, loads)
    assert [
        load + size * assigned_counts[shard] for shard, load in enumerate(loads)
    ] == expected
    assert sorted(heap) == sorted((load, shard) for shard, load in enumerate(expected))


def test_handles_skewed_group_ties_and_edge_case_rows(spark, as_if_large, tmp_path):
    rows = make_edge_case_docs() + [
        (n, "copy" if n % 3 == 0 else make_text(n, 1 + n % 4)) for n in range(600)
    ]
    docs_df = create_partitioned_df(spark, rows).withColumn("shard", lit("old"))
    sharded_df = assign_shards(
        docs_df, md5("text"), length("text"), col("doc_id"), shards=5
    )
    assert sharded_df.columns == [*docs_df.columns, "slot"]
    write_shards(sharded_df, str(tmp_path / "shards"))

    written_rows = pq.read_table(tmp_path / "shards").to_pylist()
    assert sort_rows((row["doc_id"], row["text"]) for row in written_rows) == sort_rows(
        rows
    )
    assert written_rows == sorted(
        written_rows, key=lambda row: (row["shard"], row["slot"])
    )
    assert_valid_shard_assignment(
        [
            (row["text"], len(row["text"] or " "), row["shard"], row["slot"])
            for row in written_rows
        ],
        5,
    )


def test_handles_empty_input(spark):
    assert (
        assign_shards(
            create_partitioned_df(spark, []), col("text"), lit(1), col("doc_id")
        ).collect()
        == []
    )


def test_job_assigns_identical_texts_to_same_shard(spark, small_dir):
    texts = {
        doc.doc_id: doc.text.encode()
        for doc in jobs.read_table(spark, small_dir, "documents").collect()
    }
    assignments = jobs.assign_document_shards(spark, small_dir).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in assignments) == sorted(expected)
    assert_valid_shard_assignment(
        [(texts[row.doc_id], row.size, row.shard, row.slot) for row in assignments], 16
    )
