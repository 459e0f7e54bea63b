"""Skew-aware joins that stay parallel when one key accounts for a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both inputs come directly from a shuffle and nothing
downstream relies on its partitioning. A lookup against an aggregate meets neither condition, so these joins
detect hot keys explicitly.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from metrogauge.session import (
    broadcast_bytes,
    broadcast_rows,
    materialize,
    rows_per_task,
    shuffle_partitions,
)

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)

# Keeps a slice small enough for one task to hash and sort in memory.
_MAX_SLICE_ROWS = 400_000

# Enough for four decades of monthly periods.
_MAX_MASK_BITS = 512


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int | None = None, grain: int = 1
) -> DataFrame | None:
    """Return the keys with too many rows for one task and their ``_shards`` counts, or None if there are none.

    Triggers a count over the key columns. Null is treated as a regular key.
    """
    return find_hot_keys_from_counts(
        rows.groupBy(*keys).agg(F.expr("count(*) AS _rows")),
        keys,
        "_rows",
        min_rows,
        grain,
    )


def find_hot_keys_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    count_col: str,
    min_rows: int | None = None,
    grain: int = 1,
) -> DataFrame | None:
    """Like ``find_hot_keys``, but for a table with one row per key and its row count in ``count_col``.

    A key is hot if its count exceeds both ``min_rows`` (default ``rows_per_task``) and the average shuffle partition
    size divided by ``grain``. A higher ``grain`` keeps colliding shards from overloading a partition. The number of
    hot keys is less than the partition count times ``grain``, so the result is marked for broadcast.
    """
    spark = counts.sparkSession
    total_rows, max_count = counts.selectExpr(
        f"coalesce(sum({count_col}), 0)", f"coalesce(max({count_col}), 0)"
    ).first()
    threshold = max(
        min_rows or rows_per_task(spark),
        total_rows // (shuffle_partitions(spark) * grain),
    )
    if max_count <= threshold:
        return None
    hot_keys = counts.filter(f"{count_col} > {threshold}").select(
        *keys, F.expr(f"ceil({count_col} / {threshold}) AS _shards")
    )
    return F.broadcast(materialize(hot_keys))


def with_shard_counts(rows: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Add each key's shard count as ``_shards``, defaulting to 1 for keys not in ``hot_keys``."""
    aliases = {key: f"_hot_{key}" for key in hot_keys.columns if key != "_shards"}
    join_condition = (
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
        or "true"
    )
    joined = rows.join(
        hot_keys.withColumnsRenamed(aliases), F.expr(join_condition), "left"
    )
    return joined.withColumn("_shards", F.expr("coalesce(_shards, 1)")).drop(
        *aliases.values()
    )


def sharded_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    hot_keys: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Like ``salted_join``, but with precomputed ``hot_keys``."""
    # The hint keeps Spark from broadcasting ``rows``, whose size it underestimates after an explode.
    if hot_keys is None:
        return rows.join(lookup.hint("merge"), list(keys), how)

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            with_shard_counts(df, hot_keys)
            .withColumn("_salt", F.expr(salt_expr))
            .drop("_shards")
        )

    salted_rows = with_salt(rows, f"pmod(xxhash64({', '.join(spread_by)}), _shards)")
    replicated_lookup = with_salt(lookup, "explode(sequence(0L, _shards - 1))")
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has few rows per key. ``how`` must be inner or a left join type.

    Hot keys are salted with a hash of ``spread_by``, so shard assignment is deterministic across task retries.
    Only the lookup rows of hot keys are replicated. Without hot keys this is a plain join.
    """
    return sharded_join(rows, lookup, keys, spread_by, find_hot_keys(rows, keys), how)


def repartition_round_robin(
    rows: DataFrame, group_col: str, index_col: str
) -> DataFrame:
    """Distribute the rows of each ``group_col`` value round-robin across shuffle partitions by ``index_col``.

    Intended for small but compute-heavy rows, whose partitions AQE would otherwise coalesce.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    return rows.repartitionById(
        num_partitions,
        F.expr(
            f"int((pmod(xxhash64({group_col}), {num_partitions}) + {index_col}) % {num_partitions})"
        ),
    )


def repartition_balanced(
    rows: DataFrame, groups: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Pack low-cardinality ``groups`` contiguously into partitions of equal, bounded size, adding ``_slice``.

    Rows of a group with equal ``spread_by`` values are co-located, so ``distinct`` needs no further shuffle.
    Triggers a count over the group columns.
    """
    spark = rows.sparkSession
    group_hash = F.xxhash64(*groups)
    group_sizes = dict(rows.groupBy(group_hash).count().collect()) or {0: 1}
    total_rows = sum(group_sizes.values())
    rows_per_slice = max(
        rows_per_task(spark),
        min(math.ceil(total_rows / shuffle_partitions(spark)), _MAX_SLICE_ROWS),
    )
    group_ranges = zip(group_sizes.items(), accumulate(group_sizes.values(), initial=0))
    values_sql = ", ".join(
        f"({key}L, {start}L, {size}L)" for (key, size), start in group_ranges
    )
    layout = spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS layout(_group, _start, _size)"
    )

    joined = rows.withColumn("_group", group_hash).join(
        F.broadcast(layout), "_group", "left"
    )
    position_expr = (
        f"coalesce(_start + pmod(xxhash64({', '.join(spread_by)}), _size), 0)"
    )
    sliced = joined.withColumn(
        "_slice", F.expr(f"int({position_expr} DIV {rows_per_slice})")
    ).drop(*layout.columns)
    return sliced.repartitionById(math.ceil(total_rows / rows_per_slice), "_slice")


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes."""
    widths = [
        (
            f"coalesce(octet_length(CAST(`{field.name}` AS STRING)), 0) + 8L"
            if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
            else "8L"
        )
        for field in rows.schema
    ]
    return F.expr(" + ".join(widths))


def fits_broadcast(spark: SparkSession, row_count: int, size_bytes: int) -> bool:
    return row_count <= broadcast_rows(spark) and size_bytes <= broadcast_bytes(spark)


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether ``lookup`` is within the broadcast row and byte limits. Scans it once."""
    row_count, size_bytes = lookup.select(
        F.count("*"), F.sum(estimate_row_bytes(lookup))
    ).first()
    return fits_broadcast(lookup.sparkSession, row_count, size_bytes or 0)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small, else ``salted_join``. ``lookup`` should be cheap to read twice."""
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, spread_by, how)


def apply_bloom_filter(
    rows: DataFrame, key_hash: Column, included_hashes: DataFrame
) -> DataFrame:
    """Keep the ``rows`` whose ``key_hash`` may be in ``included_hashes``, without shuffling them.

    ``included_hashes`` has a single column and is broadcast as a Bloom filter of at most ``broadcast_rows`` words.
    The false positive rate grows with the number of hashes, so an exact join must follow.
    """
    num_words = max(broadcast_rows(rows.sparkSession), 1)
    bits_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (52, 58)
    )
    probe_cols = {
        "_word": F.expr(f"pmod(_hash, {num_words})"),
        "_bits": F.expr(bits_expr),
    }
    bloom_filter = (
        included_hashes.toDF("_hash")
        .withColumns(probe_cols)
        .groupBy("_word")
        .agg(F.expr("bit_or(_bits) AS _set"))
    )
    probe_rows = rows.withColumn("_hash", key_hash).withColumns(probe_cols)
    return (
        probe_rows.join(F.broadcast(bloom_filter), "_word")
        .filter("(_set & _bits) = _bits")
        .select(*rows.columns)
    )


def anti_join_by_bitmask(
    rows: DataFrame, excluded_keys: DataFrame, entity_col: str
) -> DataFrame | None:
    """Anti-join ``rows`` to ``excluded_keys`` without shuffling ``rows``, or return None if there are too many keys.

    Intended for composite keys of an ``entity_col``, such as a metro, and a low-cardinality period. Each entity is
    broadcast once, with one bit per period. ``excluded_keys`` must contain only the key columns and is read twice.
    """
    period_cols = [name for name in excluded_keys.columns if name != entity_col]
    if not period_cols:
        return None
    periods = excluded_keys.select(*period_cols).distinct().limit(_MAX_MASK_BITS + 1)
    periods = materialize(
        periods.coalesce(1).withColumn("_bit", F.monotonically_increasing_id())
    )
    num_bits = periods.count()
    if not 0 < num_bits <= _MAX_MASK_BITS:
        return None
    word_exprs = {
        f"_word_{n}": f"IF(_bit DIV 64 = {n}, shiftleft(1L, int(_bit % 64)), 0L)"
        for n in range(num_bits // 64 + 1)
    }
    by_entity = excluded_keys.join(F.broadcast(periods), period_cols).groupBy(
        entity_col
    )
    masks = materialize(
        by_entity.agg(
            *[F.expr(f"bit_or({bit}) AS {word}") for word, bit in word_exprs.items()]
        )
    )
    if not is_broadcastable(masks):
        return None
    joined = rows.join(F.broadcast(periods), period_cols, "left").join(
        F.broadcast(masks), entity_col, "left"
    )
    match_expr = " | ".join(f"({word} & {bit})" for word, bit in word_exprs.items())
    return joined.filter(f"coalesce({match_expr}, 0) = 0").select(
        *[f"`{name}`" for name in rows.columns]
    )


def skew_aware_semi_join(
    rows: DataFrame, included_keys: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Keep the ``rows`` that match ``included_keys``, a table of key columns that should be cheap to read twice."""
    return lookup_join(
        rows, included_keys, included_keys.columns, spread_by, "left_semi"
    )


def skew_aware_anti_join(
    rows: DataFrame, excluded_keys: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Drop the ``rows`` that match ``excluded_keys``, a table of key columns that should be cheap to read twice."""
    return lookup_join(
        rows, excluded_keys.distinct(), excluded_keys.columns, spread_by, "left_anti"
    )
