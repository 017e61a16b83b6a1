"""Skew-safe group operations. One group may hold much of the table, so none is collected into a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# One salt per bit of a long, because each group tracks its salts in a bitmask.
_NUM_SALTS = 64

# Maximum hash ranges per group for row numbering. A group of ten billion rows has a few million per range.
_NUM_HASH_RANGES = 2**12

# Bitmap size in longs for ``prefilter_by_keys``. Handles about ten million keys; false positives rise beyond that.
_BITMAP_WORDS = 2**19

TILE_KEYS = ["left_block", "right_block"]


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread: str,
    aggregates: Mapping[str, Column],
    transform: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Add group aggregates to each row, like a window partitioned by ``keys``. Keys must not be null.

    Uses partial aggregation before the shuffle and salts the join back on the ``spread`` column. Aggregates are
    replicated only for the salts present in each group, so small groups incur no extra fan-out. ``transform`` may
    add columns to the aggregated DataFrame or filter it. Filtering out a group drops its rows from the result.
    """
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64(spread), F.lit(_NUM_SALTS)).cast("int")
    )
    groups = salted.groupBy(*keys).agg(
        F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    single_salt = F.array(F.bit_count(F.col("salts") - 1))
    present_salts = F.filter(
        F.lit(list(range(_NUM_SALTS))), lambda salt: F.getbit("salts", salt) == 1
    )
    salts = F.when(
        (F.col("salts") > 0) & (F.bit_count("salts") == 1), single_salt
    ).otherwise(present_salts)
    return salted.join(
        transform(groups).withColumn("salt", F.explode(salts)).drop("salts"),
        [*keys, "salt"],
    ).drop("salt")


def salted_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, salted as in ``with_group_aggregates``."""
    return with_group_aggregates(
        df, keys, spread, {}, lambda groups: groups.join(lookup, list(keys), "left")
    )


def prefilter_by_keys(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``lookup``, plus some false positives, without shuffling ``df``.

    Use this to prune wide rows before a join. Only a bitmap of key hashes is broadcast, and its size is bounded
    regardless of the number of keys.
    """
    word = F.shiftright(F.xxhash64(key), 6).bitwiseAND(_BITMAP_WORDS - 1)
    bit = F.xxhash64(key).bitwiseAND(63)
    bit_positions = lookup.select(word.alias("word"), bit.cast("int").alias("bit"))
    bitmap = bit_positions.groupBy("word").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")
    )
    return df.join(
        F.broadcast(bitmap),
        (word == F.col("word")) & (F.getbit("bits", bit) == 1),
        "semi",
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    out_col: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Number each group's rows consecutively from 0, in a pseudorandom order determined only by ``order_cols``.

    Each group is split into hash ranges that are numbered in parallel, offset by the row count of earlier ranges.
    Rows with equal ``order_cols`` get consecutive numbers, with ``ties`` as tiebreakers. Keys must not be null.
    ``df`` is read twice.
    """
    df = df.withColumn(
        "stretch", F.pmod(F.xxhash64(*order_cols), F.lit(_NUM_HASH_RANGES))
    )
    cumsum = F.sum("count").over(Window.partitionBy(*keys).orderBy("stretch"))
    offsets = (
        df.groupBy(*keys, "stretch")
        .count()
        .select(*keys, "stretch", (cumsum - F.col("count")).alias(out_col))
    )
    local_rank = F.row_number().over(
        Window.partitionBy(*keys, "stretch").orderBy(*order_cols, *ties)
    )
    return (
        df.join(offsets, [*keys, "stretch"])
        .withColumn(out_col, F.col(out_col) + local_rank - 1)
        .drop("stretch")
    )


def assign_offsets(
    df: DataFrame, keys: Sequence[str], order_col: str, size_col: str, out_col: str
) -> DataFrame:
    """Like ``number_rows``, but assign start offsets to rows of length ``size_col``. ``order_col`` must be unique."""

    def prefix_sum(partition_cols: Sequence[str], sort_col: str) -> Column:
        return F.sum(size_col).over(
            Window.partitionBy(*partition_cols).orderBy(sort_col)
        ) - F.col(size_col)

    # Unlike pmod, a bitmask is non-nullable, so the join adds no null filter and both sides can reuse one shuffle.
    df = df.withColumn(
        "stretch", F.xxhash64(order_col).bitwiseAND(_NUM_HASH_RANGES - 1)
    )
    range_keys = [*keys, "stretch"]
    range_sizes = df.groupBy(range_keys).agg(F.sum(size_col).alias(size_col))
    offsets = range_sizes.select(
        *range_keys, prefix_sum(keys, "stretch").alias(out_col)
    )
    return (
        df.join(offsets, range_keys)
        .withColumn(out_col, F.col(out_col) + prefix_sum(range_keys, order_col))
        .drop("stretch")
    )


def deal_into_tiles(
    df: DataFrame, keys: Sequence[str], id_col: str, weight: Column, settled: Column
) -> DataFrame:
    """Replicate each group's rows into tiles of bounded size for pairwise comparison.

    Each group is hash-partitioned into blocks, and ``weight`` is the fraction of a block that a row occupies. A tile
    holds the rows whose ``block`` is ``left_block`` or ``right_block``, which may be equal. Each pair of rows is
    assigned to exactly one tile, but tiles with only ``settled`` rows are skipped, so a huge group with few
    unsettled rows takes linear work. Single-row groups produce no tiles.
    """
    # Use a decimal so that a retried task computes the same sums regardless of row order.
    df = df.withColumns(
        {"share": F.least(weight, F.lit(1.0)).cast("decimal(8, 7)"), "settled": settled}
    )
    fits_one_block = F.sum("share") <= 1

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("share")).otherwise(0))).cast("int")

    df = with_group_aggregates(
        df,
        keys,
        id_col,
        {
            "group_size": F.count("*"),
            "open_blocks": count_blocks(~F.col("settled")),
            "settled_blocks": F.when(fits_one_block, 0).otherwise(
                count_blocks(F.col("settled"))
            ),
        },
        lambda groups: groups.filter("group_size > 1 AND open_blocks > 0"),
    )
    open_blocks = F.col("open_blocks")
    settled_blocks = F.col("settled_blocks")
    id_hash = F.hash(id_col)
    in_settled = F.col("settled") & (settled_blocks > 0)
    block = F.when(in_settled, open_blocks + F.pmod(id_hash, settled_blocks)).otherwise(
        F.pmod(id_hash, open_blocks)
    )
    num_partner_blocks = F.when(in_settled, open_blocks).otherwise(
        open_blocks + settled_blocks
    )
    return (
        df.withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partner_blocks - 1)))
        .withColumns(
            dict(
                zip(
                    TILE_KEYS,
                    (F.least("block", "partner"), F.greatest("block", "partner")),
                )
            )
        )
        .drop(
            "share", "settled", "group_size", "open_blocks", "settled_blocks", "partner"
        )
    )
