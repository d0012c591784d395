"""Tests for product quantisation against a brute-force reference that computes every distance directly."""

from __future__ import annotations

import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from panelcast.llm.jobs import compress_embeddings
from panelcast.llm.vector_codes import compress_vectors, train_codebooks
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    create_partitioned_df,
    sort_rows,
    collect_sorted_rows,
)
from tests.llm.embeddings import SCHEMA, Row, clustered, integers, make_edge_case_rows


def find_nearest_centroid(
    subvector: list[int], codebook: list[list[int]]
) -> tuple[int, int]:
    return min(
        (sum((x - y) ** 2 for x, y in zip(subvector, centroid)), index)
        for index, centroid in enumerate(codebook)
    )


def compute_reference_quantisation(
    rows: list[Row], num_subvectors: int, num_centroids: int, num_iterations: int
) -> tuple[list, list[tuple]]:
    """Return the codebooks and each valid row's ID, label, code and quantisation error."""
    valid_rows = [
        (vec_id, integers(vector), label)
        for vec_id, vector, label in rows
        if integers(vector) is not None
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    sub_dim = -(-max(len(vector) for _, vector, _ in valid_rows) // num_subvectors)
    codebooks, assignments = [], []
    for start in range(0, sub_dim * num_subvectors, sub_dim):
        subvectors = [
            (vector + [0] * sub_dim * num_subvectors)[start : start + sub_dim]
            for _, vector, _ in valid_rows
        ]
        codebook = subvectors[:num_centroids]
        for _ in range(num_iterations):
            clusters = [[] for _ in codebook]
            for subvector in subvectors:
                clusters[find_nearest_centroid(subvector, codebook)[1]].append(
                    subvector
                )
            codebook = [
                [sum(xs) // len(xs) for xs in zip(*cluster)] or centroid
                for cluster, centroid in zip(clusters, codebook)
            ]
        codebooks.append(codebook)
        assignments.append(
            [find_nearest_centroid(subvector, codebook) for subvector in subvectors]
        )
    return codebooks, [
        (
            vec_id,
            label,
            bytes(index for _, index in row_assignments),
            sum(error for error, _ in row_assignments),
        )
        for (vec_id, _, label), row_assignments in zip(valid_rows, zip(*assignments))
    ]


@pytest.mark.parametrize(
    "rows, parts, entries, rounds",
    [
        (clustered(200, 12), 4, 130, 3),
        (clustered(9, 10) + make_edge_case_rows(10), 4, 64, 2),
    ],
)
def test_codes_match_brute_force_for_regular_and_edge_case_rows(
    spark, rows, parts, entries, rounds
):
    df = create_partitioned_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["vector", "code"], lit(1))
    )
    codebooks = train_codebooks(df, parts, entries, rounds)
    expected_entries, expected = compute_reference_quantisation(
        rows, parts, entries, rounds
    )
    assert codebooks.entries.tolist() == expected_entries
    result = compress_vectors(df, codebooks)
    assert collect_sorted_rows(result, "vec_id", "label", "code", "error") == sort_rows(
        expected
    )
    assert result.columns == [
        "vec_id",
        "label",
        *CONFLICTING_COLUMN_NAMES,
        "vector",
        "code",
        "error",
    ]


def test_error_is_squared_distance_to_decoded_vector(spark):
    rows = clustered(300, 16)
    df = create_partitioned_df(spark, rows, SCHEMA)
    codebooks = train_codebooks(df, parts=4, entries=200, rounds=1)
    decoded = compress_vectors(df, codebooks).withColumn(
        "decoded", codebooks.decoded(col("code"))
    )
    for vec_id, vector, error in collect_sorted_rows(
        decoded, "vec_id", "decoded", "error"
    ):
        assert (
            sum(
                (x - y) ** 2
                for x, y in zip(vector, integers(rows[vec_id][1]), strict=True)
            )
            == error
        )


def test_job_reports_codes_label_errors_and_codebook_digest(
    spark, as_if_large, small_dir
):
    embeddings = pq.read_table(f"{small_dir}/embeddings.parquet").to_pylist()
    codebooks, rows = compute_reference_quantisation(
        [(row["vec_id"], row["embedding"], row["label"]) for row in embeddings],
        16,
        64,
        2,
    )
    components = ",".join(
        str(x) for codebook in codebooks for centroid in codebook for x in centroid
    )
    digest = hashlib.sha256(components.encode()).hexdigest()
    error_by_label = Counter()
    for _, label, _, error in rows:
        error_by_label[label] += error
    expected = [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, label, code, error in rows
    ]
    result = compress_embeddings(spark, small_dir)
    assert collect_sorted_rows(result, *result.columns) == sort_rows(expected)


def test_empty_input(spark):
    df = create_partitioned_df(spark, [], SCHEMA)
    codebooks = train_codebooks(df)
    assert (
        codebooks.entries.size == 0 and compress_vectors(df, codebooks).collect() == []
    )
