"""A distributed Bloom filter, stored as a table so it can scale beyond one machine's memory.

The filter is split into 256-bit blocks, one per row. A key sets eight bits within one block,
so inserting keys is a grouped ``bit_or`` and probing is a join on the block index.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from siftmill.functions.base import all_of, null_as_false

# Gives a false positive rate of about 2 in 10,000 at full capacity.
BITS_PER_KEY = 24

WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
BLOCK_SCHEMA = ", ".join(f"{name} BIGINT" for name in ("block", *WORD_COLUMNS))


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter on column ``key`` for up to ``capacity`` keys; ``blocks`` stores its bits."""

    key: str
    capacity: int
    blocks: DataFrame

    def blocks_with(self, df: DataFrame) -> DataFrame:
        """Return the filter's blocks after inserting the keys of ``df``."""
        new_blocks = df.select(
            self._block().alias("block"),
            *map(Column.alias, self._masks(), WORD_COLUMNS),
        )
        aggregates = [bit_or(word).alias(word) for word in WORD_COLUMNS]
        return self.blocks.unionByName(new_blocks).groupBy("block").agg(*aggregates)

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        might_contain = self._covered_by([col(word) for word in WORD_COLUMNS])
        joined_df = df.withColumn("block", self._block()).join(
            self.blocks, "block", "left"
        )
        return joined_df.filter(~might_contain).select(*df.columns)

    def _block(self) -> Column:
        num_blocks = max(
            1, math.ceil(self.capacity * BITS_PER_KEY / (64 * len(WORD_COLUMNS)))
        )
        return pmod(xxhash64(lit("block"), self.key), lit(num_blocks))

    def _masks(self) -> list[Column]:
        """Build a two-bit mask per word, taking each bit position from six bits of the key hash."""
        key_hash = xxhash64(lit("bits"), self.key)

        def bit_mask(index: int) -> Column:
            position = shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
            return call_function("shiftleft", lit(1).cast("bigint"), position)

        return [
            bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
            for i in range(len(WORD_COLUMNS))
        ]

    def _covered_by(self, words: list[Column]) -> Column:
        pairs = zip(words, self._masks())
        return null_as_false(
            all_of(word.bitwiseAND(mask) == mask for word, mask in pairs)
        )
