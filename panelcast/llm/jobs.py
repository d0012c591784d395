"""Jobs that run the corpus operators with default settings on the tables in an input directory.

When an operator returns text or tokens, its job outputs digests of them, which are cheap to store and to compare
across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    expr,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sha2,
    transform,
    trim,
    try_sum,
    unhex,
)

from panelcast.llm import (
    chat_digests,
    chat_trees,
    decontamination,
    html_extraction,
    jaccard_join,
    line_dedup,
    packing,
    phrase_index,
    pii,
    pii_labels,
    quality,
    sharding,
    substring_dedup,
    toxicity,
    vector_codes,
)
from panelcast.llm.pii_patterns import KINDS
from panelcast.llm.tokens import ID_BYTES
from panelcast.operators.joins import salted_left_join
from panelcast.sources.storage import join_path
from panelcast.sources.workspace import materialize


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the input directory."""
    return spark.read.parquet(join_path(input_dir, f"{name}.parquet"))


def _sha256(text: Column | str) -> Column:
    return sha2(coalesce(text, lit("")), 256)


def extract_page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = html_extraction.extract_main_text(read_table(spark, input_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def evaluate_document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    metrics_df = quality.evaluate_quality(read_table(spark, input_dir, "documents"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return metrics_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "reason",
        "char_distance",
        "word_distance",
    )


def measure_benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching item ids."""
    index = phrase_index.build_index(read_table(spark, input_dir, "documents"))
    overlap_df = decontamination.find_contamination(
        index, read_table(spark, input_dir, "benchmark")
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = _sha256(array_join("item_ids", ",")).alias("items_sha256")
    return overlap_df.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def compute_conversation_digests(turns_df: DataFrame) -> DataFrame:
    """Round-trip conversations through prefix trees and compute digests of their turns and training text."""
    return chat_digests.digest_conversations(
        chat_trees.read_conversations(chat_trees.build_trees(turns_df))
    )


def deduplicate_document_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    deduped_df = line_dedup.remove_repeated_lines(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed_lines")
    )


def train_toxicity_chain(
    spark: SparkSession, input_dir: str
) -> toxicity.ClassifierChain:
    """Train a classifier chain on the ``labels`` table to predict ``junk`` first and then ``toxic``."""
    labels_df = read_table(spark, input_dir, "labels").select(
        "doc_id", (1 - col("quality")).alias("junk"), "toxic"
    )
    return toxicity.fit_chain(
        read_table(spark, input_dir, "documents"), labels_df, ["junk", "toxic"]
    )


def compute_toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity and junk probabilities and whether it is classified as toxic."""
    scored_df = toxicity.score_toxicity(
        read_table(spark, input_dir, "documents"),
        train_toxicity_chain(spark, input_dir),
    )
    return scored_df.select(
        "doc_id", col("rejected").alias("toxic"), "p_toxic", "p_junk"
    )


def pack_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack documents into sequences and return each chunk's position and a checksum of its token ids."""
    sequences_df = packing.pack_sequences(read_table(spark, input_dir, "documents"))
    chunks_df = sequences_df.select("sequence_id", "input_ids", inline("pieces"))
    checksum = expr(
        f"crc32(substring(input_ids, offset * {ID_BYTES} + 1, length * {ID_BYTES})) AS ids_crc32"
    )
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def find_near_duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count."""
    return jaccard_join.find_similarity_classes(
        read_table(spark, input_dir, "documents")
    )


def assign_document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size, co-locating identical texts."""
    text = coalesce("text", lit(""))
    size = (octet_length(text).cast("long") + 1).alias("size")
    docs_df = read_table(spark, input_dir, "documents")
    docs_df = docs_df.select(
        "doc_id",
        size,
        crc32(text).alias("text_crc32"),
        unhex(_sha256(text)).alias("digest"),
    )
    sharded_df = sharding.assign_shards(
        docs_df, group=col("digest"), size=col("size"), key=col("doc_id")
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def deduplicate_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents and return word counts and a digest of the remaining text."""
    deduped_df = substring_dedup.remove_repeated_passages(
        read_table(spark, input_dir, "documents")
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def compress_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each embedding's hex-encoded 16-byte code, its quantization error and the total error for its label."""
    embeddings_df = read_table(spark, input_dir, "embeddings").select(
        "vec_id", "label", "embedding"
    )
    codebooks = vector_codes.train_codebooks(embeddings_df)
    encoded_df = materialize(vector_codes.compress_vectors(embeddings_df, codebooks))
    label_stats_df = encoded_df.groupBy("label").agg(
        try_sum("error").alias("label_error"), count("*").alias("count")
    )
    label_stats_df = materialize(label_stats_df)
    code = lower(F.hex("code")).alias("code")
    digest = lit(codebooks.digest()).alias("codebooks_sha256")
    joined_df = salted_left_join(
        encoded_df, label_stats_df.drop("count"), label_stats_df.drop("label_error")
    )
    return joined_df.select("vec_id", code, "error", "label_error", digest)


def detect_document_pii(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest covering only the pattern-matched spans."""
    docs_df = read_table(spark, input_dir, "documents").select("doc_id", "text")
    pii_df = pii.find_pii(
        docs_df, pii.fit_tagger(pii_labels.generate_weak_labels(docs_df))
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_pattern_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = _sha256(format_spans(pattern_spans)).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_pattern_spans, KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )
