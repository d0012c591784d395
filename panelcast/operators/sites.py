"""Site register operators: master records, name mappings, and the site universe that the sample is projected to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from panelcast.columns import GEOGRAPHY, PACK, PERIOD
from panelcast.functions.names import fill_missing_text
from panelcast.functions.ordering import first_non_null, sort_key
from panelcast.operators.joins import null_safe_join
from panelcast.operators.rules import is_listed_city
from panelcast.sources.workspace import fits_broadcast_threshold, materialize

SITE_COLUMNS = ("pchc", *GEOGRAPHY, "est")


def site_master(register: DataFrame) -> DataFrame:
    """Deduplicate the register by site code, taking each attribute's first non-null value in ``row_no`` order."""
    attributes = [
        first_non_null(name, col("row_no"))
        for name in (*GEOGRAPHY, "hospital", "pop", "est")
    ]
    return register.groupBy("pchc").agg(*attributes, count("*").alias("source_rows"))


def build_name_mapping(register: DataFrame) -> DataFrame:
    """Map each official name and alias to its first site code, by ``row_no``, within its district."""
    names = array(
        struct("hospital", lit(True).alias("official")),
        struct(col("hospital_alias").alias("hospital"), lit(False).alias("official")),
    )
    exploded = register.select("row_no", "pchc", *GEOGRAPHY, inline(names)).dropna(
        subset=["pchc", "hospital"]
    )
    first_codes = exploded.groupBy("hospital", *GEOGRAPHY, "official").agg(
        min_by("pchc", "row_no").alias("pchc")
    )
    return first_codes.groupBy(*GEOGRAPHY, "hospital", "pchc").agg(
        F.max("official").alias("official")
    )


def get_mapped_geography(mapping: DataFrame) -> DataFrame:
    """Return one province, city and district per site code in a name mapping, preferring official names to aliases."""
    order = sort_key("alias_only", *GEOGRAPHY, "hospital")
    flagged = mapping.withColumn("alias_only", ~col("official"))
    return flagged.groupBy("pchc").agg(
        *[first_non_null(name, order) for name in GEOGRAPHY]
    )


def get_reported_geography(panel: DataFrame) -> DataFrame:
    """Return the earliest reported geography per site and market. ``panel`` should be materialized.

    Finding the earliest row requires a sort, so for a large panel only sites with conflicting values are sorted.
    """
    site_keys = ["pchc", "market"]

    def get_earliest_geography(df: DataFrame) -> DataFrame:
        variants = df.groupBy(*site_keys, *GEOGRAPHY).agg(
            F.min(sort_key(*PERIOD, *PACK)).alias("since")
        )
        return variants.groupBy(*site_keys).agg(
            *[first_non_null(name, col("since")) for name in GEOGRAPHY]
        )

    if fits_broadcast_threshold(panel):
        return get_earliest_geography(panel)
    has_conflict = expr(
        " OR ".join(f"NOT min({name}) <=> max({name})" for name in GEOGRAPHY)
    ).alias("disputed")
    # Materialize, or Spark would optimize away the ``distinct`` before these aggregates and sort all rows.
    variants = materialize(panel.select(*site_keys, *GEOGRAPHY).distinct()).groupBy(
        *site_keys
    )
    site_geography = materialize(
        variants.agg(*[F.min(name).alias(name) for name in GEOGRAPHY], has_conflict)
    )
    conflict_ids = materialize(
        site_geography.filter("disputed").select(xxhash64(*site_keys).alias("id"))
    )

    def join_conflicts(df: DataFrame, how: str) -> DataFrame:
        return df.join(conflict_ids, xxhash64(*site_keys) == col("id"), how)

    return join_conflicts(site_geography.drop("disputed"), "anti").unionByName(
        get_earliest_geography(join_conflicts(panel, "semi"))
    )


def _locate(reported: DataFrame, master: DataFrame, how: str) -> DataFrame:
    """Join sample sites to their master records, preferring the geography they reported."""
    registered = master.select("pchc", struct(*GEOGRAPHY).alias("registered"), "est")
    sites = null_safe_join(
        reported.withColumn("in_panel", lit(True)), registered, ["pchc"], how
    )
    geography = [coalesce(name, f"registered.{name}").alias(name) for name in GEOGRAPHY]
    return sites.select(
        "market", "pchc", *geography, "est", isnotnull("in_panel").alias("in_panel")
    )


def universe(reported: DataFrame, master: DataFrame) -> DataFrame:
    """Return every site in one market's panel or in the register, with its income ``est`` and an ``in_panel`` flag."""
    return _locate(reported, master, "full").drop("market")


def build_universe_by_market(
    reported: DataFrame, master: DataFrame, sales: DataFrame
) -> DataFrame:
    """Build a ``universe`` per market, including unsampled sites only in cities where the market has ``sales``."""
    candidates = null_safe_join(
        master.select(*SITE_COLUMNS),
        sales.select("market", "city").distinct(),
        ["city"],
    )
    unsampled = null_safe_join(
        candidates, reported, ["pchc", "market"], "anti"
    ).withColumn("in_panel", lit(False))
    return _locate(reported, master, "left").unionByName(unsampled)


def with_segment_key(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``calibration`` flag and ``segment_key``: city plus district for calibration cities, otherwise city."""
    key = when(
        col("calibration"), concat("city", fill_missing_text("district"))
    ).otherwise(col("city"))
    return df.withColumn(
        "calibration", is_listed_city(rules, "calibration_city")
    ).withColumn("segment_key", key)


def segment_table(city_segments: DataFrame, rules: DataFrame) -> DataFrame:
    """Build the lookup from ``segment_key`` to ``segment``, keeping duplicates."""
    return with_segment_key(city_segments, rules).select(
        "segment_key", col("seg_up").alias("segment")
    )


def assign_segments(
    sites: DataFrame, segments: DataFrame, rules: DataFrame
) -> DataFrame:
    """Join sites to the segment lookup, one row per match. Unmatched sites are dropped and not projected."""
    return null_safe_join(
        with_segment_key(sites, rules), segments, ["segment_key"]
    ).drop("segment_key")


def segmented_sites(
    sites: DataFrame, segments: DataFrame, rules: DataFrame
) -> DataFrame:
    """Like ``assign_segments``, but count duplicate lookup entries in ``copies`` instead of duplicating site rows."""
    return assign_segments(
        sites,
        segments.groupBy("segment_key", "segment").agg(count("*").alias("copies")),
        rules,
    )
