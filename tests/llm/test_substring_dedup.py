"""Tests for substring deduplication against a brute-force reference that indexes every window."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import jobs
from panelcast.llm.parcels import ShuffleRoute, unpack_records
from panelcast.llm.statements import PASSAGE_REMOVAL_SQL
from panelcast.llm.substring_dedup import (
    PassageDeduplicator,
    count_min_estimates,
    remove_repeated_passages,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    apply_random_edits,
    create_partitioned_df,
    sort_rows,
    make_edge_case_docs,
    make_text,
    collect_sorted_rows,
    run_duckdb_query,
    split_words,
)


def brute_force_substring_dedup(docs: list[tuple], window_size: int) -> list[tuple]:
    def enumerate_windows(words: list[str]) -> enumerate:
        return enumerate(zip(*(words[shift:] for shift in range(window_size))))

    sorted_docs = sorted(
        (doc_id, split_words(text)) for doc_id, text in docs if doc_id is not None
    )
    first_doc_ids = {
        window: doc_id
        for doc_id, words in reversed(sorted_docs)
        for _, window in enumerate_windows(words)
    }
    result = []
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in docs):
        starts = [
            start
            for start, window in enumerate_windows(words)
            if doc_id is not None and first_doc_ids[window] < doc_id
        ]
        removed = {start + shift for start in starts for shift in range(window_size)}
        result.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for n, word in enumerate(words) if n not in removed],
            )
        )
    return sort_rows(result)


def test_count_min_sketch_never_underestimates():
    keys = np.random.default_rng(0).integers(0, 20_000, 5000).astype(np.uint32)
    counts = np.minimum(np.bincount(keys)[keys], 2)
    narrow_estimates = count_min_estimates(keys, width=5000)
    assert (narrow_estimates >= counts).all() and (narrow_estimates > counts).any()
    assert (count_min_estimates(keys, width=1 << 20) == counts).all()


def test_only_duplicate_windows_reach_exact_pass(spark):
    docs = [
        (n, f"{make_text(n, 300)} {make_text(0, 59) * (n % 10 == 1)}")
        for n in range(1, 40)
    ]
    deduplicator = PassageDeduplicator.sized(
        50, blocks=12, shards=6, sketch_width=1 << 20
    )
    batches_df = deduplicator.suspect_windows(
        deduplicator.dealt(create_partitioned_df(spark, docs).select("doc_id", "text"))
    )
    assert sum(batch.records for batch in batches_df.collect()) == 4 * 10


@pytest.mark.parametrize("size", [4, 16, 61])
def test_shuffle_routes_records_correctly_with_batch_count_linear_in_sources(
    spark, monkeypatch, size
):
    monkeypatch.setattr("panelcast.llm.parcels.FAN_OUT", 4)
    route = ShuffleRoute.between(size, size, fields=2)
    records = np.random.default_rng(0).integers(
        0, size << 32, (size, 2, 500), dtype=np.uint64
    )
    sent = pa.concat_tables(map(route.send, records, range(size)))
    received = route.deliver(spark.createDataFrame(sent)).toArrow()
    assert max(len(sent), len(received)) <= 4 * size
    unpacked = unpack_records(received, fields=2)
    assert (
        unpacked[0] >> 32 == np.repeat(received["place"], received["records"])
    ).all()
    assert sorted(zip(*unpacked)) == sorted(zip(*np.hstack(records)))


def test_text_is_shuffled_once(spark, small_dir):
    result = remove_repeated_passages(jobs.read_table(spark, small_dir, "documents"))
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert sorted(re.findall(r"(\w*Exchange) .*hashpartitioning\(block", plan)) == [
        "Exchange",
        *["ReusedExchange"] * 2,
    ]


@pytest.mark.parametrize(
    "sketch_width, fan_out", [(16, 1024), (1 << 20, 1024), (1 << 20, 3)]
)
def test_edge_cases_match_brute_force_regardless_of_sketch_saturation(
    spark, as_if_large, monkeypatch, sketch_width, fan_out
):
    monkeypatch.setattr("panelcast.llm.parcels.FAN_OUT", fan_out)
    docs = make_edge_case_docs() + [
        (
            n,
            f"{make_text(n, n)} {apply_random_edits(make_text(0, 40), n, n % 3)}\n{make_text(n % 9, 7)}",
        )
        for n in range(40)
    ]
    docs += [
        (50, "ha " * 30),
        (51, "ha " * 8),
        (52, "ha " * 7),
        (-1, make_text(9007, 20)),
        (9999, make_text(9005, 39_000)),
    ]
    docs += [(None, make_text(0, 40)), (53, make_text(9009, 70))]
    result = remove_repeated_passages(
        create_partitioned_df(spark, docs), 8, 100_000, 150_000, sketch_width
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    ]
    assert sort_rows(actual) == brute_force_substring_dedup(docs, 8)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = create_partitioned_df(
        spark, [(1, "a b c"), (2, " x\n\na  b\tc y\nz a b c"), (3, None)]
    )
    result = remove_repeated_passages(docs, window=3)
    expected = [
        (1, "a b c", [], []),
        (2, " x\n\ny\nz ", [1, 6], [4, 9]),
        (3, None, [], []),
    ]
    assert (
        collect_sorted_rows(result, "doc_id", "text", "spans.start", "spans.end")
        == expected
    )


@pytest.mark.parametrize("docs", [[], [(1, "too short"), (2, "too short")]])
def test_empty_input_and_short_documents_are_unchanged(spark, docs):
    assert (
        collect_sorted_rows(
            remove_repeated_passages(create_partitioned_df(spark, docs)),
            "doc_id",
            "text",
        )
        == docs
    )


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_duckdb_query(PASSAGE_REMOVAL_SQL, small_dir)
    assert any(expected["n_removed"].to_pylist())
    assert_same_rows(jobs.deduplicate_passages(spark, small_dir), expected)
