"""Validation and repair of the raw feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    isnull,
    lit,
    nullif,
    size,
    split,
    struct,
    substring,
    when,
    zeroifnull,
)

from panelcast.columns import LOCATION
from panelcast.functions.amounts import safe_divide, total
from panelcast.functions.codes import is_valid_code
from panelcast.functions.fingerprints import line_fingerprint, line_hash
from panelcast.functions.names import remove_spaces
from panelcast.functions.periods import month_number, quarter_of_year
from panelcast.operators.joins import salted_left_join, union_by_name
from panelcast.operators.sieve import DuplicateHashes
from panelcast.operators.sites import build_name_mapping
from panelcast.plans.projection import ProjectionPlan
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.inputs import Inputs
from panelcast.sources.storage import join_path
from panelcast.sources.workspace import materialize, resolve_output_folder, tidy

PASSED, QUARANTINED = "passed", "quarantined"


def _has_consistent_period() -> Column:
    expected_quarter = concat("year", quarter_of_year(month_number(col("date"))))
    return (col("year") == substring("date", 1, 4)) & col("quarter").eqNullSafe(
        expected_quarter
    )


def _is_null_or_infinite(col_name: str) -> Column:
    return isnull(col_name) | (F.abs(col_name) == float("inf"))


def with_failed_checks(feed: DataFrame, register: DataFrame) -> DataFrame:
    """Add a ``failed_checks`` array with the names of the checks that each feed row fails.

    - 'period': the month is malformed, or the year or quarter is inconsistent with it
    - 'site': the site code is missing or not registered
    - 'packid': the pack code is not seven digits
    - 'product': market, drug class or molecule is null
    - 'amount': units or sales are null or infinite
    - 'resent': the row duplicates the content of an earlier row

    Duplicates are detected with an aggregation rather than a window, so a heavily duplicated line cannot skew one task.
    Only rows with a duplicate hash are aggregated, and as long as there are few of them, the rest are not shuffled.
    """
    duplicate_candidates, unique_rows = DuplicateHashes(feed.select(line_hash())).split(
        feed, line_hash()
    )
    df = materialize(duplicate_candidates.withColumn("_line", line_fingerprint()))
    line_counts = df.groupBy("_line").agg(
        F.min("row_no").alias("_first_sent"), count("*").alias("count")
    )
    duplicates = materialize(line_counts.filter("count > 1"))
    df = union_by_name(
        [
            salted_left_join(
                df, duplicates.drop("count"), duplicates.drop("_first_sent")
            ),
            unique_rows,
        ]
    )

    code_counts = feed.groupBy("pchc").count()
    unregistered = materialize(
        code_counts.join(register, "pchc", "anti").select(
            "pchc", lit(True).alias("_unregistered")
        )
    )
    df = salted_left_join(df, unregistered, code_counts)

    failure_conditions = {
        "period": ~_has_consistent_period(),
        "site": col("_unregistered"),
        "packid": ~is_valid_code("packid"),
        "product": isnull("market") | isnull("atc3") | isnull("molecule"),
        "amount": _is_null_or_infinite("units") | _is_null_or_infinite("sales"),
        "resent": col("row_no") > col("_first_sent"),
    }
    failed_names = concat_ws(
        " ", *[when(condition, name) for name, condition in failure_conditions.items()]
    )
    failed_checks = array_remove(split(failed_names, " "), "")
    return df.select(*feed.columns, failed_checks.alias("failed_checks"))


@tidy
def validate_panel_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the feed into valid and quarantined rows, and list each failed check by ``row_no``.

    Writes ``verdict=passed`` and ``verdict=quarantined`` under ``<output_dir>/validated_feed`` in separate passes,
    since a partitioned write would sort the whole feed. The job fails if their row counts do not add up to the feed's.
    """
    tables = Inputs(spark, input_dir)
    feed = tables["panel_feed"]
    verdict = when(size("failed_checks") == 0, PASSED).otherwise(QUARANTINED)
    validated = with_failed_checks(feed, tables["site_register"]).withColumn(
        "verdict", verdict
    )
    path = join_path(
        resolve_output_folder(spark, "validate_panel_feed", input_dir, output_dir),
        "validated_feed",
    )
    for name in (QUARANTINED, PASSED):
        partition_df = validated.filter(col("verdict") == name).drop("verdict")
        partition_df.write.parquet(join_path(path, f"verdict={name}"), "overwrite")

    output_df = spark.read.schema(validated.schema).parquet(path)
    if (output_count := output_df.count()) != (input_count := feed.count()):
        raise RuntimeError(
            f"{input_count} feed rows were read, but {output_count} passed or were quarantined"
        )
    quarantined = output_df.filter(col("verdict") == QUARANTINED)
    return quarantined.select("row_no", explode("failed_checks").alias("failed_check"))


def resent_sales(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how much resent lines, which the panel does not deduplicate, inflate each city's quarterly sales."""
    lines = ProjectionPlan.over(spark, input_dir, settings).lines
    line_counts = lines.groupBy(line_fingerprint(), "quarter", *LOCATION, "sales").agg(
        count("*").alias("copies")
    )
    city_totals = line_counts.groupBy("quarter", *LOCATION).agg(
        F.sum("copies").alias("line_count"),
        F.sum(expr("copies - 1")).alias("resent_lines"),
        total(expr("sales * copies")).alias("sales"),
        total(expr("sales * nullif(copies - 1, 0)")).alias("resent_sales"),
    )
    return city_totals.filter("resent_lines > 0").withColumn(
        "resent_share", safe_divide("resent_sales", col("sales"))
    )


@tidy
def match_site_names(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Count the site codes that match each row's city and name, ignoring spaces, and return the code if it is unique.

    Matches in the row's district take precedence. The mapping is aggregated to one row per join key
    before the joins, so a common name does not fan out the feed. The joins are salted to handle skew.
    """
    normalized_name = nullif(remove_spaces("hospital"), lit("")).alias("name")
    known_names = materialize(
        mapping.select(normalized_name, "city", "district", "pchc")
    )
    match_summary = struct(
        count_distinct("pchc").alias("candidates"), F.min("pchc").alias("pchc")
    )
    matched = reported_names = materialize(
        rows.select("row_no", normalized_name, "city", "district")
    )
    for match_level, join_keys in {
        "in_district": ["name", "city", "district"],
        "in_city": ["name", "city"],
    }.items():
        code_lookup = materialize(
            known_names.dropna(subset=join_keys)
            .groupBy(*join_keys)
            .agg(match_summary.alias(match_level))
        )
        matched = salted_left_join(
            matched, code_lookup, reported_names.groupBy(*join_keys).count()
        )
    best_match = coalesce("in_district", "in_city")
    return matched.select(
        "row_no",
        zeroifnull(best_match["candidates"]).alias("candidates"),
        when(best_match["candidates"] == 1, best_match["pchc"]).alias("pchc"),
    )


def resolve_uncoded_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve missing site codes in the feed from the reported site names."""
    tables = Inputs(spark, input_dir)
    return match_site_names(
        tables["panel_feed"].filter(isnull("pchc")),
        build_name_mapping(tables["site_register"]),
    )
