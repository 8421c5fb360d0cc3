"""Join strategies that handle skewed keys."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    equal_null,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from starlot.sizes import estimate_size_bytes, fits_broadcast

# Number of salt buckets that each hot key is spread across.
NUM_SALT_BUCKETS = 256
# A key is hot if it holds at least this fraction of the rows in a `PROBE_FRACTION` sample.
HOT_KEY_THRESHOLD = 0.01
PROBE_FRACTION = 0.01
# Prefiltering pays off only if the increment is at most about this fraction of the stored data.
SMALL_INCREMENT_RATIO = 0.1
# Maximum number of ranges in a filter that covers an increment's keys.
KEY_RANGES = 64
# The Bloom filter is broadcast as at most 2**20 rows of two longs, regardless of the key count.
SIEVE_SLOT_BITS = 20

_SALT = "_salt"
# Matches string, binary, and any type containing a map or variant, which Spark cannot hash.
_UNSALTED_TYPES = re.compile(r"^(string|binary)$|\bmap<|\bvariant(?=[,>]|$)")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    skewed_like: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per key.

    The result always matches a plain inner, left, semi or anti join. The table is broadcast if it
    is small enough. For a larger table:

    - If `rows` may have hot keys, pass `skewed_like`: stored data with a similar key distribution.
      Its hot keys are salted, and only the lookup rows for those keys are replicated.
    - Otherwise, such as for pre-aggregated rows, a plain join is used, and adaptive query
      execution (AQE) can still split oversized partitions.
    """
    keys = [on] if isinstance(on, str) else list(on)
    join = join_null_safe if null_safe else DataFrame.join
    if fits_broadcast(table):
        return join(rows, broadcast(table), keys, how)
    if skewed_like is None:
        return join(rows, table, keys, how)
    return salted_join(
        rows, table, keys, how, build_hot_key_predicate(skewed_like, keys), null_safe
    )


def sparse_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: Literal["left_semi", "left_anti"],
    *,
    skewed_like: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Run a semi or anti `lookup_join` on stored rows with few matches.

    Only rows that may match are shuffled.
    """
    if fits_broadcast(table):
        return lookup_join(rows, table, keys, how, null_safe=null_safe)
    candidates, unmatched = split_by_bloom_filter(rows, table, keys)
    joined = lookup_join(
        candidates, table, keys, how, skewed_like=skewed_like, null_safe=null_safe
    )
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling it, into possible and impossible key matches in `table`.

    Matching is null-safe. The Bloom filter has a bounded size, so its false positive rate grows
    with the number of keys. Each output reads both inputs, which must not change between reads.
    """
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    slot = shiftrightunsigned(key_hash, 64 - SIEVE_SLOT_BITS)
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = broadcast(
        table.groupBy(slot.alias("_slot")).agg(bit_or(mask).alias("_bits"))
    )
    may_match = (slot == col("_slot")) & (col("_bits").bitwiseAND(mask) == mask)
    return rows.join(bloom_filter, may_match, "left_semi"), rows.join(
        bloom_filter, may_match, "left_anti"
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    is_hot_key: Column,
    null_safe: bool = False,
) -> DataFrame:
    """Run a shuffled lookup join, salting keys matching `is_hot_key` into `NUM_SALT_BUCKETS`.

    Both sides are shuffled, and nothing downstream relies on that partitioning, so AQE can split
    any partition that is still too large. The salt is deterministic: a retried task sends every
    row to the same partition.
    """
    join = join_null_safe if null_safe else DataFrame.join
    num_buckets = when(is_hot_key, NUM_SALT_BUCKETS).otherwise(1)
    # Adding the partition id spreads even exact duplicates across buckets. Non-key strings are
    # excluded from the hash so that the optimizer can still prune unused name columns.
    hash_columns = [
        column for column, dtype in rows.dtypes if not _UNSALTED_TYPES.search(dtype)
    ]
    salt_hash = F.hash(*keys, *hash_columns).cast("bigint") + spark_partition_id()
    salted = rows.withColumn(_SALT, pmod(salt_hash, num_buckets))
    replicated = table.withColumn(_SALT, explode(sequence(lit(0), num_buckets - 1)))
    return join(salted, replicated, [*keys, _SALT], how).drop(_SALT)


def build_hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate for key combinations that hold at least `HOT_KEY_THRESHOLD` of the rows.

    A hot key's hash spans two adjacent quantiles of all hashes, so one pass with a fixed-size
    sketch finds it without a shuffle. The predicate only affects partitioning, never results.
    """
    typed_keys = [col(key).try_cast(rows.schema[key].dataType) for key in keys]
    key_hash = xxhash64(*typed_keys).cast("double")
    num_quantiles = round(3 / HOT_KEY_THRESHOLD)
    sample = rows.select(key_hash.alias("fingerprint")).sample(PROBE_FRACTION, seed=0)
    quantiles = sample.approxQuantile(
        "fingerprint",
        [i / num_quantiles for i in range(num_quantiles + 1)],
        HOT_KEY_THRESHOLD / 10,
    )
    return key_hash.isin(
        sorted({low for low, high in pairwise(quantiles) if low == high})
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti join with null-safe equality on the join keys."""
    right_keys = {key: f"_their_{key}" for key in keys}
    conditions = [equal_null(key, right_key) for key, right_key in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def prefilter_by_keys(
    stored: DataFrame, increment: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the stored rows that match the increment's keys, without a shuffle.

    Filtering pays off only if the increment can be broadcast and is small relative to the stored
    data. Otherwise, all stored rows are returned.
    """
    is_small = (
        estimate_size_bytes(increment)
        <= estimate_size_bytes(stored) * SMALL_INCREMENT_RATIO
    )
    if not (is_small and fits_broadcast(increment)):
        return stored
    return join_null_safe(stored, broadcast(increment.select(*keys)), keys, "left_semi")


def build_key_range_predicate(rows: DataFrame, key: str) -> Column:
    """Build a range predicate covering an integer key's values in `rows`, for data skipping."""
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    bucket = floor((col(key) - float(min_key)) / ((max_key - min_key) / KEY_RANGES + 1))
    ranges = (
        rows.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    return reduce(or_, (col(key).between(start, end) for _, start, end in ranges))


def upsert(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert the incoming rows, replacing all stored rows with the same keys (null-safe).

    Uses an anti join and a union instead of a full outer join, which could neither broadcast a
    small increment nor split a hot key.
    """
    return join_null_safe(
        stored, incoming.select(*keys), keys, "left_anti"
    ).unionByName(incoming)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
