"""Repair of feed values that would drop or misattribute sales, where the row or site register provides the correct value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    substring,
    trim,
    upper,
    when,
)

from panelcast.columns import GEOGRAPHY
from panelcast.functions.codes import pad_code
from panelcast.functions.periods import month_number, quarter_of_year
from panelcast.operators.joins import salted_left_join
from panelcast.operators.sites import build_name_mapping, site_master
from panelcast.quality.feed import match_site_names
from panelcast.sources.inputs import Inputs
from panelcast.sources.outputs import write_table
from panelcast.sources.storage import Folder, join_path
from panelcast.sources.workspace import (
    materialize,
    resolve_output_folder,
    tidy,
    working_tables,
)

SITE_KEY = ("pchc", *GEOGRAPHY)
REPAIRABLE_COLUMNS = ("year", "quarter", "packid", "market", "molecule", *SITE_KEY)


def _normalized_columns() -> dict[str, Column]:
    month = month_number(col("date"))
    year = when(isnotnull(month), substring("date", 1, 4))
    return {
        "year": coalesce(year, "year"),
        "quarter": coalesce(concat(year, quarter_of_year(month)), "quarter"),
        "packid": when(
            col("packid").rlike(r"\A[0-9]+\z"), pad_code("packid")
        ).otherwise(col("packid")),
        "market": upper(trim("market")),
        "molecule": upper(trim("molecule")),
    }


def _with_recovered_sites(df: DataFrame, register: DataFrame) -> DataFrame:
    """Fill missing site codes by name, then missing geography by site code. ``df`` must be materialized."""
    matches = match_site_names(
        df.filter(isnull("pchc")), build_name_mapping(register)
    ).select("row_no", "pchc")
    with_codes = df.join(matches.toDF("row_no", "_found"), "row_no", "left")
    with_codes = materialize(
        with_codes.withColumn("pchc", coalesce("pchc", "_found")).drop("_found")
    )

    geography_lookup = site_master(register.dropna(subset="pchc")).select(
        "pchc", struct(*GEOGRAPHY).alias("_registered")
    )
    enriched = salted_left_join(
        with_codes, materialize(geography_lookup), with_codes.groupBy("pchc").count()
    )
    return enriched.withColumns(
        {name: coalesce(name, f"_registered.{name}") for name in GEOGRAPHY}
    ).drop("_registered")


@tidy
def with_repairs(feed: DataFrame, register: DataFrame) -> DataFrame:
    """Repair the feed and add a ``repairs`` array with the ``column_name``, ``old_value`` and ``new_value`` of each change.

    - Year and quarter are derived from the month, if it is well-formed.
    - Numeric pack codes are zero-padded. Retired codes are handled later, by the run.
    - Market and molecule are trimmed and uppercased.
    - A missing site code is filled if the row's name and city match exactly one registered site.
    - A missing province, city or district is filled from the site's master record.

    No value is replaced with null. Only rows missing a site code or geography are joined; the rest are never shuffled.
    """
    df = feed.withColumn("_received", struct(*REPAIRABLE_COLUMNS))
    has_site_key = expr(" AND ".join(f"{name} IS NOT NULL" for name in SITE_KEY))
    recovered = materialize(
        _with_recovered_sites(materialize(df.filter(~has_site_key)), register)
    )
    repaired = (
        df.filter(has_site_key)
        .unionByName(recovered)
        .withColumns(_normalized_columns())
    )

    def build_log_entry(name: str) -> Column:
        old, new = col("_received")[name], col(name)
        entry = struct(
            lit(name).alias("column_name"),
            old.alias("old_value"),
            new.alias("new_value"),
        )
        return when(~old.eqNullSafe(new), entry)

    return repaired.select(
        *feed.columns,
        array_compact(array(*map(build_log_entry, REPAIRABLE_COLUMNS))).alias(
            "repairs"
        ),
    )


def repair_panel_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair the feed's recoverable codes, periods, names and geography, and list every changed value by ``row_no``.

    Overwrites the log ``<output_dir>/feed_repairs`` and the full repaired feed, ``<output_dir>/panel_feed.parquet``,
    which can be used as input to a run. Raises ``ValueError`` if that path overlaps the raw feed.
    """
    tables = Inputs(spark, input_dir)
    target = Inputs(
        spark, resolve_output_folder(spark, "repair_panel_feed", input_dir, output_dir)
    )
    if Folder(spark, target.path("panel_feed")).overlaps(
        Folder(spark, tables.path("panel_feed"))
    ):
        raise ValueError("the mended feed needs another folder than the raw feed")
    with working_tables():
        repaired = with_repairs(
            tables.as_received("panel_feed"), tables["site_register"]
        )
        write_table(repaired.drop("repairs"), target.path("panel_feed"))
        return write_table(
            repaired.select("row_no", inline("repairs")),
            join_path(target.folder, "feed_repairs"),
        )
