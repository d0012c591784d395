"""Tests for the pipeline stages on injected cases. The texts and their 'toxic' word are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from panelcast.llm.batches import SLICE_BYTES
from tests.llm.corpora import (
    apply_random_edits,
    create_partitioned_df,
    sort_rows,
    make_edge_case_docs,
    make_text,
    collect_sorted_rows,
)

QUESTION = make_text(500, 25)
FOOTER = "Subscribe to our letter of 2020."
CLEAN_DOCS = [(n, make_text(n, 60)) for n in range(40)]
TOXIC_DOCS = [(100 + n, f"{make_text(100 + n, 60)} wrax wrax") for n in range(12)]
DOCS_WITH_FOOTER = [
    (200, f"{make_text(200, 60)}\n{FOOTER}"),
    (201, f"{make_text(201, 60)}\n{FOOTER.upper()}"),
]
DUPLICATE_DOC = (202, make_text(3, 60))
# The line breaks differ from the original, so only document-level deduplication detects it.
NEAR_DUPLICATE_DOC = (
    203,
    apply_random_edits(make_text(4, 60), 0, 1).replace(" ", "\n", 30),
)
CONTAMINATED_DOC = (204, f"{make_text(204, 40)} {QUESTION} {make_text(205, 40)}")
DOCS = [
    *CLEAN_DOCS,
    *TOXIC_DOCS,
    *DOCS_WITH_FOOTER,
    DUPLICATE_DOC,
    NEAR_DUPLICATE_DOC,
    CONTAMINATED_DOC,
    *make_edge_case_docs(),
]
REPEATED_DOC = (9007, make_text(9007, 70))

EXPECTED_STAGE_CHANGES = {
    "toxicity": (TOXIC_DOCS, []),
    "line_dedup": ([DOCS_WITH_FOOTER[1], DUPLICATE_DOC], [(201, make_text(201, 60))]),
    "near_duplicates": ([DUPLICATE_DOC, NEAR_DUPLICATE_DOC, REPEATED_DOC], []),
    "decontamination": ([CONTAMINATED_DOC], []),
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, 1, int(doc_id >= 100))
        for doc_id, _ in CLEAN_DOCS[:30] + TOXIC_DOCS[:8]
    ]
    tables = {
        "documents": create_partitioned_df(spark, DOCS).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": create_partitioned_df(
            spark, labels, "doc_id long, quality int, toxic int"
        ),
        "benchmark": create_partitioned_df(
            spark, [(0, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return spark.read.parquet(str(data_dir / "documents.parquet")), str(data_dir)


@pytest.mark.parametrize("name", EXPECTED_STAGE_CHANGES)
def test_stage_changes_only_targeted_documents(spark, corpus, name):
    docs_df, _ = corpus
    result_df = dict(corpus_pipeline.STAGES)[name](spark, *corpus)
    removed_docs, added_docs = EXPECTED_STAGE_CHANGES[name]
    expected_docs = DOCS + added_docs
    for doc in removed_docs:
        expected_docs.remove(doc)
    assert result_df.dtypes == docs_df.dtypes
    expected_rows = [
        (doc_id, text, None if text is None else len(text), "extra")
        for doc_id, text in expected_docs
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_chars", "row"
    ) == sort_rows(expected_rows)


def test_pipeline_packs_documents_that_pass_all_stages(spark, corpus):
    sequences = corpus_pipeline.run(spark, corpus[1]).collect()
    packed_doc_ids = {doc_id for sequence in sequences for doc_id in sequence.doc_ids}
    assert packed_doc_ids == {
        doc_id for doc_id, _ in CLEAN_DOCS + DOCS_WITH_FOOTER + make_edge_case_docs()
    }


def test_near_duplicate_with_many_edited_lines_is_fully_removed(
    spark, corpus, tmp_path
):
    lines = [make_text(300 + n, 10 + n % 21) for n in range(42)]
    edited_lines = [apply_random_edits(line, n, n % 2) for n, line in enumerate(lines)]
    docs = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        (300, "\n".join(lines)),
        (301, "\n".join(edited_lines)),
    ]
    create_partitioned_df(spark, docs).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for name in ("labels.parquet", "benchmark.parquet"):
        spark.read.parquet(f"{corpus[1]}/{name}").write.parquet(str(tmp_path / name))
    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {doc_id for sequence in sequences for doc_id in sequence.doc_ids} == {
        *dict(CLEAN_DOCS),
        300,
    }


def test_all_stages_handle_empty_input(spark, corpus):
    docs_df, data_dir = corpus
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs_df.limit(0), data_dir).collect() == []


def test_arrow_batch_size_is_limited_to_slice_size(spark):
    def measure_batches(batches):
        yield pa.record_batch({"size": [batch["text"].nbytes for batch in batches]})

    docs_df = spark.range(1000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(md5(string(id)), 300) AS text"
    )
    corpus_pipeline._limit_arrow_batch_size(spark)
    batch_sizes = [
        row.size for row in docs_df.mapInArrow(measure_batches, "size long").collect()
    ]
    assert sum(batch_sizes) >= 1000 * 32 * 300 and max(batch_sizes) < 1.1 * SLICE_BYTES
