"""Skew-safe joins of a large DataFrame to lookup tables.

The join strategy depends on the size of each side:

* A small lookup table is broadcast automatically by Spark, so skew has no effect.
* If only the left side is small, as in a micro-batch, its keys are broadcast to prune the lookup table,
  so a long history is scanned but not shuffled.
* If both sides are large, a frequency sketch detects the hot keys first. Their rows are salted across many
  tasks, and their few lookup rows are replicated for each salt value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.layout import ROW_POSITION_COLUMNS
from tillhouse.sources.folders import materialize

# At most this many keys are salted per join, which is enough for 5,000 tasks.
MAX_HOT_KEYS = 20_000
# Keys with fewer rows than this easily fit in one task.
HOT_KEY_MIN_ROWS = 1000
_SKETCH_SIZE = 3000
# Number of 64-bit words per key bitmap. With 500,000 keys, the false positive rate is about one in nine.
_BITMAP_WORDS = 65536


@dataclass(frozen=True)
class JoinSpec:
    """An equi-join to the lookup table ``members`` on shared column names: 'left', 'inner', 'left_semi' or 'left_anti'.

    ``unique_rows`` declares that the left side has unique join keys, which skips hot key detection. ``cut_from``
    is the table that ``members`` was projected from; its size then decides whether to broadcast. Spark assumes
    all string columns have the same width, so it greatly underestimates the size of a wide table's unique key.
    """

    members: DataFrame
    on: Sequence[str]
    how: str = "left"
    nulls_equal: bool = False
    unique_rows: bool = False
    cut_from: DataFrame | None = None


def frequent_values(
    column: Column, limit: int, sketch_size: int = _SKETCH_SIZE
) -> Column:
    """Aggregate to the most frequent values, as structs of ``item`` and estimated ``count``."""
    return F.call_function("approx_top_k", column, F.lit(limit), F.lit(sketch_size))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is the size of its files."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame estimated to be too large to broadcast, so it is computed once and its size is known."""
    return rows if can_broadcast(rows) else materialize(rows)


def join_all(
    rows: DataFrame, joins: Sequence[JoinSpec], keys_like: DataFrame | None = None
) -> DataFrame:
    """Apply several joins, detecting the hot keys for all of them in one pass over the key columns.

    ``keys_like`` is an optional DataFrame that is cheaper to scan than ``rows`` and has the same hot keys. The salt
    hashes every column of ``rows`` unless it has ``ROW_POSITION_COLUMNS``, so select the required columns first.
    """
    num_salts = _get_shuffle_partitions(rows)
    large_joins = {
        index: join
        for index, join in enumerate(joins)
        if _exceeds_broadcast_threshold(join)
    }
    if large_joins and can_broadcast(rows):
        pruned_joins = (
            _prune_lookup(join, rows) if index in large_joins else join
            for index, join in enumerate(joins)
        )
        return reduce(_equi_join, list(pruned_joins), rows)
    skew_candidates = {
        index: join for index, join in large_joins.items() if not join.unique_rows
    }
    hot_hashes = dict(
        zip(
            skew_candidates,
            _find_hot_keys(
                rows if keys_like is None else keys_like,
                list(skew_candidates.values()),
                num_salts,
            ),
        )
    )
    if any(hot_hashes.values()):
        # Unlike a random salt, a hash is stable across task retries. The partition id spreads exact duplicates.
        salt_columns = (
            ROW_POSITION_COLUMNS
            if set(ROW_POSITION_COLUMNS) <= set(rows.columns)
            else (F.spark_partition_id(), *rows.columns)
        )
        rows = rows.withColumn(
            "_spread", F.pmod(F.xxhash64(*salt_columns), F.lit(num_salts))
        )
    for index, join in enumerate(joins):
        if index in large_joins and can_broadcast(join.members):
            join = replace(join, members=join.members.hint("merge"))
        rows = (
            _salted_join(rows, join, hot_hashes[index], num_salts)
            if hot_hashes.get(index)
            else _equi_join(rows, join)
        )
    return rows.drop("_spread")


def skew_safe_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Apply a single skew-safe join."""
    return join_all(rows, [JoinSpec(lookup_df, on, how)])


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed. Keys that are hot on the right are salted on that side."""
    if can_broadcast(left) or can_broadcast(right):
        return left.join(right, list(on))
    is_hot = build_hot_key_predicate(right, on)
    if is_hot is None:
        return skew_safe_join(left, right, on, "inner")
    non_hot_matches = skew_safe_join(
        left.filter(~is_hot), right.filter(~is_hot), on, "inner"
    )
    return non_hot_matches.unionByName(
        skew_safe_join(right.filter(is_hot), left.filter(is_hot), on, "inner")
    )


def build_hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys of ``rows``, or None if there are none."""
    (hot_hashes,) = _find_hot_keys(
        rows, [JoinSpec(rows, keys)], _get_shuffle_partitions(rows)
    )
    return _is_hot_key(rows, keys, hot_hashes) if hot_hashes else None


def exclude_existing(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in ``existing``. The batch must have unique keys."""
    return join_all(
        batch,
        [
            JoinSpec(
                existing.select(*keys),
                keys,
                "left_anti",
                unique_rows=True,
                cut_from=existing,
            )
        ],
    )


def exclude_existing_wide(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`exclude_existing`, for wide rows with few existing matches, which are found by shuffling only keys."""
    if not can_broadcast(existing):
        semi_join = JoinSpec(
            existing.select(*keys),
            keys,
            "left_semi",
            unique_rows=True,
            cut_from=existing,
        )
        existing = materialize(join_all(batch.select(*keys), [semi_join]))
    return exclude_existing(batch, existing, keys)


def prefilter_by_bitmap(
    rows: DataFrame, lookup_df: DataFrame, group_column: str, key: str
) -> DataFrame:
    """Keep rows that may match ``lookup_df``, without shuffling them. An exact join must follow to drop false positives.

    Each group gets a fixed-size bitmap that is broadcast regardless of the lookup size, so there should be few groups.
    ``key`` must have the same type on both sides.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.pmod(F.xxhash64(key), F.lit(64)).cast("int"),
    )
    bitmaps = lookup_df.groupBy(group_column, word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed = rows.withColumn("_word", word_index).join(
        F.broadcast(bitmaps), [group_column, "_word"]
    )
    return probed.filter(F.col("_bits").bitwiseAND(bit_mask) != 0).select(rows.columns)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _exceeds_broadcast_threshold(join: JoinSpec) -> bool:
    return not can_broadcast(join.members if join.cut_from is None else join.cut_from)


def _prune_lookup(join: JoinSpec, rows: DataFrame) -> JoinSpec:
    semi_join = JoinSpec(rows.select(*join.on), join.on, "left_semi", join.nulls_equal)
    return replace(join, members=_equi_join(join.members, semi_join))


def _find_hot_keys(
    rows: DataFrame, joins: Sequence[JoinSpec], num_tasks: int
) -> list[list[int]]:
    """For each join, return the hashes of up to ``MAX_HOT_KEYS`` keys that would each fill over a quarter of a task."""
    if not joins:
        return []
    limit = min(4 * num_tasks, MAX_HOT_KEYS)
    sketches = (
        frequent_values(F.xxhash64(*join.on), limit, max(_SKETCH_SIZE, 6 * limit))
        for join in joins
    )
    total_rows, *top_keys_per_join = rows.agg(F.count("*"), *sketches).first()
    threshold = max(HOT_KEY_MIN_ROWS, total_rows / num_tasks / 4)
    return [
        [key["item"] for key in top_keys if key["count"] >= threshold]
        for top_keys in top_keys_per_join
    ]


def _is_hot_key(
    sketched_df: DataFrame, on: Sequence[str], hot_hashes: list[int]
) -> Column:
    """Build a hot key predicate for either join side. Hashes depend on type, so keys are cast to match ``sketched_df``."""
    key_types = dict(sketched_df.dtypes)
    return F.xxhash64(*(F.col(name).cast(key_types[name]) for name in on)).isin(
        hot_hashes
    )


def _salted_join(
    rows: DataFrame, join: JoinSpec, hot_hashes: list[int], num_salts: int
) -> DataFrame:
    is_hot = _is_hot_key(rows, join.on, hot_hashes)
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    salted_lookup = join.members.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    rows = rows.withColumn("_salt", F.when(is_hot, F.col("_spread")).otherwise(0))
    return _equi_join(
        rows, JoinSpec(salted_lookup, [*join.on, "_salt"], join.how, join.nulls_equal)
    ).drop("_salt")


def _equi_join(rows: DataFrame, join: JoinSpec) -> DataFrame:
    if not join.nulls_equal:
        return rows.join(join.members, list(join.on), join.how)
    key_aliases = {name: f"_member_{name}" for name in join.on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(
        join.members.withColumnsRenamed(key_aliases), conditions, join.how
    ).drop(*key_aliases.values())
