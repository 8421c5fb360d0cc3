"""Exact membership tests without a join, for keys from a universe that is known in advance.

The first Bloom filter contains the listed keys. The second contains the first filter's false
positives among the remaining keys, the third contains the second's false positives among the listed
keys, and so on until a level has no false positives. See Larisch et al., "CRLite" (2017).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    col,
    explode,
    expr,
    forall,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    transform,
    when,
    xxhash64,
)

from starlot.llm.common.columns import array_literal
from starlot.sources.scratch import stage, staging_scope

# The cascade is embedded in the query plan, so its size is checked before each level is built.
MAX_BYTES = 32 << 20
# Approximate upper bound on the false positive rate of each level.
FALSE_POSITIVE_RATE = 1 / 16


class CascadeTooLargeError(ValueError):
    """Raised when the cascade for the listed keys would exceed its size limit."""


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with `probes` hash functions and `bits` bits packed into 64-bit `words`."""

    bits: int
    probes: int
    seed: int
    words: tuple[int, ...] = ()

    @classmethod
    def sized_for(cls, n_keys: int, error_rate: float, seed: int) -> BloomFilter:
        n_probes = math.ceil(-math.log2(error_rate))
        return cls(64 * math.ceil(n_keys * n_probes / math.log(2) / 64), n_probes, seed)

    def filled_with(self, keys: DataFrame) -> BloomFilter:
        bits = transform(self._probes(), lambda probe: self._bit(col("key"), probe))
        word = bit_or(expr("shiftleft(1L, int(bit % 64))"))
        set_bits = keys.select(explode(bits).alias("bit"))
        words = dict(set_bits.groupBy(shiftright("bit", 6)).agg(word).collect())
        return replace(
            self, words=tuple(words.get(index, 0) for index in range(self.bits // 64))
        )

    def may_hold(self, key: Column) -> Column:
        words = array_literal(self.words, "bigint")

        def is_set(probe: Column) -> Column:
            bit = self._bit(key, probe)
            word = get(words, shiftright(bit, 6).cast("int"))
            return getbit(word, (bit % 64).cast("int")) == 1

        return forall(self._probes(), is_set)

    def _probes(self) -> Column:
        return sequence(lit(1), lit(self.probes))

    def _bit(self, key: Column, probe: Column) -> Column:
        return pmod(xxhash64(lit(self.seed), probe, key), self.bits)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that alternate between listed and unlisted keys."""

    levels: tuple[BloomFilter, ...]

    def holds(self, key: Column) -> Column:
        """Test whether a key is listed. Exact within the universe, approximate outside it."""
        is_listed = lit(len(self.levels) % 2 == 1)
        for index, level in reversed(list(enumerate(self.levels))):
            is_listed = when(level.may_hold(key), is_listed).otherwise(index % 2 == 1)
        return is_listed


@staging_scope()
def build_cascade(
    listed: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
) -> BloomCascade:
    """Build a cascade from two DataFrames with a `key` column, ignoring null and duplicate keys.

    The first level is sized to produce about as many false positives as there are listed keys. The
    universe is therefore scanned twice but never shuffled, and the cascade grows logarithmically
    with its size. Raises `CascadeTooLargeError` if the cascade would exceed `max_bytes`.
    """
    included = stage(listed.select("key").dropna().distinct())
    excluded = universe.select("key").dropna()
    n_excluded = excluded.agg(approx_count_distinct("key")).first()[0]
    levels: list[BloomFilter] = []
    while n_included := included.count():
        error_rate = min(FALSE_POSITIVE_RATE, n_included / max(n_excluded, 1))
        level = BloomFilter.sized_for(n_included, error_rate, seed=len(levels))
        if sum(bloom.bits for bloom in [*levels, level]) > 8 * max_bytes:
            raise CascadeTooLargeError(
                f"the listed keys need more than {max_bytes} bytes"
            )
        levels.append(level.filled_with(included))
        positives = excluded.filter(levels[-1].may_hold(col("key"))).distinct()
        included, excluded = (
            stage(positives.join(included, "key", "left_anti")),
            included,
        )
        n_excluded = n_included
    return BloomCascade(tuple(levels))
