"""Detect benchmark contamination in a training corpus by matching n-grams against its positional index."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    zeroifnull,
)

from panelcast.llm.phrase_index import (
    DOCUMENT_KEY,
    PhraseIndex,
    build_index,
    locate_phrases,
)
from panelcast.operators.joins import broadcast_if_compact, null_safe_join
from panelcast.sources.workspace import materialize, tidy

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def build_item_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's ``window``-word n-grams as ``terms``. Shorter items yield one n-gram, and empty items none."""
    lower_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    items = benchmark.select(
        "item_id", regexp_extract_all(lower_text, lit(TERM_PATTERN), 0).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    exploded_items = items.filter(size("words") > 0).withColumn(
        "start", explode(starts)
    )
    return exploded_items.select(
        "item_id", F.slice("words", col("start"), window).alias("terms")
    )


def find_contamination(
    index: PhraseIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Compute each indexed document's n-gram overlap with the ``text`` of the benchmark items.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by a match), ``spans`` (the matched ranges
    as word positions), ``item_ids`` (sorted strings) and ``contaminated``. A match may contain up to ``slop`` extra
    words.

    Null document or item text is treated as empty, and long text is not truncated. Duplicate documents are preserved,
    while duplicate items count once. Items with a null ID still match but are omitted from ``item_ids``. Extra columns
    are ignored. An empty benchmark flags no documents, and an empty index returns an empty DataFrame.
    """
    matches = locate_phrases(index, build_item_ngrams(benchmark, window), slop)
    preceding = (
        Window.partitionBy(*DOCUMENT_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    matches = matches.withColumn("reach", F.max("end").over(preceding))

    is_new_span = col("reach").isNull() | (col("start") > col("reach"))
    starts, ends = (
        sort_array(collect_list(when(is_new_span, col(name))))
        for name in ("start", "reach")
    )
    hits = matches.groupBy(*DOCUMENT_KEY).agg(
        F.sum(greatest(col("end") - greatest("start", "reach"), lit(0))).alias("n_hit"),
        arrays_zip(
            starts.alias("start"), array_append(ends, F.max("end")).alias("end")
        ).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return index.documents.join(hits, DOCUMENT_KEY, "left").select(
        "doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        *[coalesce(name, array()).alias(name) for name in ("spans", "item_ids")],
        col("n_hit").isNotNull().alias("contaminated"),
    )


@tidy
def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows whose ``doc_id`` matches a contaminated document (null-safe), leaving all other rows unchanged."""
    flagged = find_contamination(build_index(docs), benchmark, window, slop).filter(
        "contaminated"
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    return null_safe_join(
        rows,
        broadcast_if_compact(materialize(flagged.select("doc_id"))),
        ["doc_id"],
        "anti",
    ).select("row.*")
