"""Apply analyst-maintained lists and corrections as joins against the rule table.

If several rules of the same kind match a row, the one with the lowest ``rule_no`` takes precedence.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from panelcast.columns import DELIVERY_KEY, DELIVERY_MEASURES
from panelcast.functions.ordering import first_non_null
from panelcast.operators.joins import null_safe_join

ADJUSTMENT_CONDITIONS = ("city", "pack_id", "prod_desc")
# Maps each rule kind that sets a corporation to the column it matches on, in order of application.
CORPORATION_RULES = {"product_corp": "prod_desc", "corp_rename": "corp_desc"}


def get_listed_cities(rules: DataFrame, kind: str) -> DataFrame:
    """Return the cities on the 'calibration_city', 'target_city' or 'partner_city' list, for semi and anti joins."""
    return rules.filter((col("kind") == kind) & isnotnull("city")).select("city")


def is_listed_city(rules: DataFrame, kind: str) -> Column:
    """Check whether a row's city is on the given list. A null city evaluates to false."""
    return coalesce(col("city").isin(get_listed_cities(rules, kind)), lit(False))


def resolve_rules(
    rules: DataFrame, kind: str, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the highest-priority rule of ``kind`` per fully non-null key, with ``value_cols`` in the ``rule`` struct."""
    valid_rules = rules.filter(col("kind") == kind).dropna(subset=list(keys))
    return valid_rules.groupBy(*keys).agg(
        min_by(struct(*value_cols), "rule_no").alias("rule")
    )


def _override_if_matched(new_value: Column, column: str) -> Column:
    return when(isnotnull("rule"), new_value).otherwise(col(column))


def _wildcard_patterns(columns: Sequence[str]) -> Column:
    """Return an array of the distinct structs formed by setting any subset of the given string columns to null."""
    field_options = [(name, f"CAST(NULL AS STRING) AS {name}") for name in columns]
    struct_exprs = [
        f"struct({', '.join(fields)})" for fields in itertools.product(*field_options)
    ]
    return expr(f"array_distinct(array({', '.join(struct_exprs)}))")


def correct_corporations(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Reassign products to their owners, then rename corporations. Products without a name get a null corporation."""
    join_keys = {
        kind: struct(lit(kind).alias("kind"), col(column).alias("name"))
        for kind, column in CORPORATION_RULES.items()
    }
    rule_key = coalesce(
        *[when(col("kind") == kind, join_key) for kind, join_key in join_keys.items()]
    )
    valid_rules = rules.withColumn("subject", rule_key).filter(
        isnotnull("subject.name")
    )
    lookup = valid_rules.groupBy("subject").agg(
        min_by(struct("new_corp"), "rule_no").alias("rule")
    )
    df = df.withColumn("corp_desc", when(isnotnull("prod_desc"), col("corp_desc")))
    for join_key in join_keys.values():
        joined = df.withColumn("subject", join_key).join(lookup, "subject", "left")
        df = joined.withColumn(
            "corp_desc", _override_if_matched(col("rule.new_corp"), "corp_desc")
        ).drop("subject", "rule")
    return df


def reprice(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Recompute units and dosage units where a rule sets a fixed price and pack size for a city and pack.

    Rows that could match a rule but have a null city or pack code get null volumes.
    """
    keys = ("city", "pack_id")
    valid_rules = rules.filter(col("kind") == "reprice").dropna(subset=list(keys))
    rule_patterns = valid_rules.select(
        inline(_wildcard_patterns(keys)), "rule_no", "price", "pack_size"
    )
    price = when(isnotnull("city") & isnotnull("pack_id"), col("price")).alias("price")
    lookup = rule_patterns.groupBy(*keys).agg(
        min_by(struct(price, "pack_size"), "rule_no").alias("rule")
    )
    units = try_divide("sales", "rule.price")
    volumes = {"units": units, "dosage_units": units * col("rule.pack_size")}
    joined = null_safe_join(df, lookup, keys, "left")
    return joined.withColumns(
        {name: _override_if_matched(value, name) for name, value in volumes.items()}
    ).drop("rule")


def get_adjustment_rules(rules: DataFrame) -> DataFrame:
    """Return ``rule_no``, ``factor`` and the conditions (as ``pattern``) of 'adjust' rules with a non-null factor."""
    valid_rules = rules.filter((col("kind") == "adjust") & isnotnull("factor"))
    return valid_rules.select(
        struct(*ADJUSTMENT_CONDITIONS).alias("pattern"), "rule_no", "factor"
    )


def match_adjustments(df: DataFrame, rules: DataFrame, how: str) -> DataFrame:
    """Join rows to each matching ``pattern``, adding the ``rule_no`` and ``factor`` of the pattern's first rule.

    A null rule condition is a wildcard. Each row is therefore exploded into the (at most eight) wildcard
    patterns of its own values, which keeps this an equi-join regardless of the number of rules.
    """
    first_rule_aggs = [
        first_non_null(name, col("rule_no")) for name in ("rule_no", "factor")
    ]
    exploded = df.withColumn(
        "pattern", explode(_wildcard_patterns(ADJUSTMENT_CONDITIONS))
    )
    return exploded.join(
        get_adjustment_rules(rules).groupBy("pattern").agg(*first_rule_aggs),
        "pattern",
        how,
    )


def with_adjustment_factor(delivery: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the adjustment ``factor`` from each delivery row's first matching rule, defaulting to 1."""
    matches = match_adjustments(delivery, rules, "left")
    return matches.groupBy(*DELIVERY_KEY).agg(
        *[F.max(name).alias(name) for name in delivery.drop(*DELIVERY_KEY).columns],
        coalesce(min_by("factor", "rule_no"), lit(1.0)).alias("factor"),
    )


def apply_adjustments(delivery: DataFrame, rules: DataFrame) -> DataFrame:
    """Scale all measures of each delivery row by its adjustment factor. Factors never compound."""
    scaled_measures = [
        (col(name) * col("factor")).alias(name) for name in DELIVERY_MEASURES
    ]
    return with_adjustment_factor(delivery, rules).select(
        *DELIVERY_KEY, *scaled_measures
    )
