"""Null-safe joins, and salted joins for hot keys."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from panelcast.sources.workspace import fits_broadcast_threshold, materialize

# Target rows per salt bucket of a hot key, for lookup joins and fan-out joins respectively.
LOOKUP_ROWS_PER_SALT = 50_000
FAN_OUT_ROWS_PER_SALT = 500

MAX_BROADCAST_KEYS = 100_000
BROADCAST_BYTES = 64 << 20

# Equal values of these types have the same binary representation, and therefore the same hash.
_HASH_SAFE_TYPES = {"string", "boolean", "int", "bigint"}


def _are_keys_hash_compatible(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> bool:
    """Return whether equal join keys are guaranteed to have the same hash on both sides."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    return all(
        left_types.get(key) in _HASH_SAFE_TYPES
        and left_types[key] == right_types.get(key)
        for key in keys
    )


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, by_hash: bool
) -> DataFrame:
    """Implement ``null_safe_join``. With ``by_hash``, shuffle and sort on a key hash, then compare the full keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [f"`{key}` <=> `{alias}`" for key, alias in aliases.items()]
    if by_hash and len(keys) > 1 and _are_keys_hash_compatible(left, right, keys):
        hashes = [
            "xxhash64(`" + "`, `".join(names) + "`)"
            for names in (aliases, aliases.values())
        ]
        # least() over booleans is equivalent to AND, but Spark does not split it into additional sort keys.
        conditions = [" = ".join(hashes), f"least(true, {', '.join(conditions)})"]
    joined = left.join(
        right.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    )
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``left.join(right, keys, how)``, but null keys match each other.

    Sites without a district and packs without a code still have sales, which a plain
    equi-join would drop. ``how`` is 'inner', 'left', 'full', 'semi' or 'anti'.

    Unless one side is broadcast, both sides are shuffled, even if one was just grouped by
    ``keys``. This plan shape lets adaptive query execution (AQE) split skewed partitions.

    Composite keys are sorted by a single hash, which is far cheaper than comparing strings. Semi and anti joins sort
    on the keys themselves, since only then does Spark buffer just one right-side row per key.
    """
    return _join(left, right, keys, how, by_hash=how not in ("semi", "anti"))


def replace_matching(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` into ``stored``, replacing all stored rows with matching keys."""
    return _join(
        stored, changes.select(*keys).distinct(), keys, "anti", by_hash=True
    ).unionByName(changes)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def full_join_totals(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum each DataFrame's non-key columns into one row per key, with nulls where a DataFrame lacks the key.

    This is equivalent to a full outer join of their totals, but runs as a single aggregation with a map-side combine.
    """
    combined = union_by_name(dfs)
    return combined.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in combined.columns if name not in keys]
    )


def broadcast_if_compact(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its size as JSON is at most ``BROADCAST_BYTES``."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(df) if size_bytes <= BROADCAST_BYTES else df


def repartition_for_fan_out(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition rows before a fan-out, using an explicit partition count so that AQE cannot coalesce them.

    Keys must not include a double summed in the same plan: if recomputed after an executor
    failure, it could differ in the last bit and send its row to a different partition.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _salt_join_inputs(
    left: DataFrame, right: DataFrame, key_counts: DataFrame, block: int
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` that splits each key's ``left`` rows into buckets, and replicate its ``right`` rows to each bucket."""
    keys = key_counts.drop("count").columns
    hot_keys = key_counts.filter(col("count") > block)
    hot_keys = materialize(
        hot_keys.select(*keys, ceil(col("count") / block).alias("_salts"))
    )
    if hot_keys.count() <= MAX_BROADCAST_KEYS:
        hot_keys = broadcast(hot_keys)
    salt_count = coalesce("_salts", lit(1))
    hashable_columns = [name for name, dtype in left.dtypes if "map<" not in dtype]
    salted_left = null_safe_join(left, hot_keys, keys, "left").withColumn(
        "_salt", pmod(xxhash64(*hashable_columns), salt_count)
    )
    replicated_right = null_safe_join(right, hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted_left.drop("_salts"), replicated_right.drop("_salts")


def salted_left_join(
    df: DataFrame,
    lookup: DataFrame,
    key_counts: DataFrame,
    block: int = LOOKUP_ROWS_PER_SALT,
) -> DataFrame:
    """Run a left ``null_safe_join`` to a materialized ``lookup``, for input where one key may have many duplicate rows.

    Duplicates compress so well that AQE, which measures bytes, underestimates the skew. Hot keys are therefore
    salted unless ``lookup`` can be broadcast. ``key_counts`` contains the join keys and the row ``count`` for each.
    """
    keys = key_counts.drop("count").columns
    if fits_broadcast_threshold(lookup):
        return null_safe_join(df, broadcast(lookup), keys, "left")
    return null_safe_join(
        *_salt_join_inputs(df, lookup, key_counts, block), [*keys, "_salt"], "left"
    ).drop("_salt")


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    block: int = FAN_OUT_ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner ``null_safe_join`` whose output is much larger than its inputs. ``left`` must be materialized.

    AQE sizes tasks by input bytes, so it misses keys with a small input and a very large
    output. This join fixes the number of tasks and distributes every key across them: a small ``left``
    is broadcast to the repartitioned ``right``, while a large one has its hot keys salted.
    """
    if fits_broadcast_threshold(left):
        partition_columns = [
            name for name, dtype in right.dtypes if name in keys or dtype != "double"
        ]
        return null_safe_join(
            broadcast(left), repartition_for_fan_out(right, partition_columns), keys
        )

    salted_left, replicated_right = (
        repartition_for_fan_out(
            side.withColumn("_block", struct(*keys, "_salt")).drop("_salt"), ["_block"]
        )
        for side in _salt_join_inputs(left, right, left.groupBy(*keys).count(), block)
    )
    return (
        salted_left.hint("shuffle_hash")
        .join(replicated_right.drop(*keys), "_block")
        .drop("_block")
    )
