"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input directory containing the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last preserves its input columns, regardless of their names.

Null and empty texts pass every filter and are packed as a single end token. Long texts are not truncated. Line and
near-duplicate deduplication keep the occurrence with the lowest ``doc_id``, and duplicate rows collapse to one. Nulls
in other columns pass through, and an empty table produces no sequences.

Stages that run Python set ``BATCH_BYTES_SETTING`` unless the session already defines it. This does not affect results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, length, lit, size, struct, when

from panelcast.llm import decontamination, jaccard_join, line_dedup, packing, toxicity
from panelcast.llm.batches import SLICE_BYTES
from panelcast.llm.jobs import read_table, train_toxicity_chain
from panelcast.sources.workspace import materialize, tidy, working_tables

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at the slice size that tasks process, unless a limit is already configured.

    Both the JVM and Python hold several copies of each batch in off-heap memory, which is scarce in long-running jobs.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)


@tidy
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a toxicity classifier chain trained on ``labels``. Other rows are unchanged."""
    _limit_arrow_batch_size(spark)
    input_df = docs.select("text", struct("*").alias("row"))
    return (
        toxicity.score_toxicity(input_df, train_toxicity_chain(spark, sf_dir))
        .filter("NOT rejected")
        .select("row.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and recompute ``n_chars``. Drop documents that become blank as a result."""
    _limit_arrow_batch_size(spark)
    metadata = struct("*").withField("text", lit("")).alias("rest")
    deduped_df = line_dedup.remove_repeated_lines(
        docs.select("doc_id", "text", metadata)
    )
    filtered_df = deduped_df.filter(
        (size("removed_lines") == 0) | col("text").rlike(r"\S")
    )
    row = col("rest").withField("text", col("text"))
    if "n_chars" in docs.columns:
        has_removed_lines = size("removed_lines") > 0
        row = row.withField(
            "n_chars",
            when(has_removed_lines, length("text")).otherwise(col("rest.n_chars")),
        )
    return filtered_df.select(row.alias("row")).select("row.*")


@tidy
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` in each near-duplicate cluster, and all documents without words."""
    _limit_arrow_batch_size(spark)
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    _limit_arrow_batch_size(spark)
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences, each with its source ``doc_ids``."""
    _limit_arrow_batch_size(spark)
    return packing.pack_sequences(docs).withColumn(
        "doc_ids", array_distinct("pieces.doc_id")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet for the next stage. The previous intermediate table is then deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    with working_tables() as temp_tables:
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
            temp_tables.keep_only(docs)
        return temp_tables.hand_over(docs)
