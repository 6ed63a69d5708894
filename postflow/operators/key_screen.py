"""A Bloom filter stored as a table, so it does not need to fit on a single machine.

The layout is a split-block filter (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient
Bloom Filters"): each key hashes to one row of eight 64-bit words and one bit in each word. The
filter is built with a `bit_or` aggregation and probed with an equi-join on the block index.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_WORDS = [f"word_{i}" for i in range(8)]
_BITS_PER_BLOCK = 64 * len(_WORDS)

# 14 bits per key gives a false positive rate of about 1 in 500.
BITS_PER_KEY = 14


@dataclass(frozen=True)
class BloomFilter:
    """An approximate set membership test with false positives but no false negatives."""

    blocks: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, key: str, bits_per_key: int = BITS_PER_KEY
    ) -> BloomFilter:
        """Build a filter from the non-null keys of `df`. Duplicates do not increase its size."""
        keys = df.select(key).dropna()
        key_count = keys.agg(approx_count_distinct(key)).first()[0]
        block_count = key_count * bits_per_key // _BITS_PER_BLOCK + 1
        words = [bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()]
        blocks = keys.groupBy(_block_index(key, block_count).alias("block_no")).agg(
            *words
        )
        return cls(blocks.withColumn("block_count", lit(block_count).cast("bigint")))

    def probe(self, df: DataFrame, key: str, output_column: str) -> DataFrame:
        """Add a boolean `output_column`, false only for absent keys. Expects distinct keys."""
        first_block = self.blocks.select("block_count").first()
        block_count = first_block[0] if first_block else 1
        bit_checks = [
            col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks(key).items()
        ]
        return (
            df.withColumn("block_no", _block_index(key, block_count))
            .join(self.blocks, "block_no", "left")
            .select(
                *df.columns,
                reduce(and_, bit_checks).eqNullSafe(True).alias(output_column),
            )
        )


def _block_index(key: str, block_count: int) -> Column:
    return pmod(xxhash64(lit("block"), key), lit(block_count))


def _bit_masks(key: str) -> dict[str, Column]:
    """Return a single-bit mask per word, each derived from a different six bits of the key hash."""
    key_hash = xxhash64(lit("bits"), key)
    one = lit(1).cast("bigint")
    shifts = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(_WORDS))
    ]
    return {
        word: call_function("shiftleft", one, shift)
        for word, shift in zip(_WORDS, shifts)
    }
