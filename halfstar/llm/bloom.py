"""A blocked Bloom filter over 64-bit hashes, built by a Spark aggregation.

All bits for a key are stored in one 64-bit block, so a probe costs one memory access (Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). At 16 bits per key, the false positive rate is about 0.5%.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, expr, shiftrightunsigned

from halfstar.llm.corpus import MEGABYTE

BLOCK_BITS = 64
# Five 6-bit hash fields select the bits within a block; the remaining high bits select the block.
BIT_INDEX_SHIFTS = (0, 6, 12, 18, 24)
BLOCK_INDEX_SHIFT = 30


@dataclass(frozen=True)
class BlockedBloomFilter:
    """Probabilistic membership filter that allows false positives but no false negatives."""

    blocks: Broadcast

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: Column,
        expected_keys: int,
        bits_per_key: float = 16,
        max_bytes: int = 64 * MEGABYTE,
    ) -> "BlockedBloomFilter":
        """Build a filter for ``expected_keys`` hashes. Hitting the ``max_bytes`` cap raises the false positive rate."""
        num_blocks = max(
            1,
            min(
                math.ceil(expected_keys * bits_per_key / BLOCK_BITS),
                max_bytes * 8 // BLOCK_BITS,
            ),
        )
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & {BLOCK_BITS - 1}))"
            for shift in BIT_INDEX_SHIFTS
        )
        block_index = (shiftrightunsigned("key", BLOCK_INDEX_SHIFT) % num_blocks).alias(
            "block"
        )
        populated_blocks = (
            df.select(key.alias("key"))
            .groupBy(block_index)
            .agg(bit_or(expr(mask)).alias("bits"))
            .toArrow()
        )
        blocks = np.zeros(num_blocks, np.int64)
        blocks[populated_blocks["block"].to_numpy()] = populated_blocks[
            "bits"
        ].to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(blocks))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Test an array of signed hashes for possible membership from within a Spark task."""
        blocks = self.blocks.value
        mask = np.zeros(len(hashes), np.int64)
        for shift in BIT_INDEX_SHIFTS:
            mask |= 1 << (hashes >> shift & BLOCK_BITS - 1)
        block_index = (hashes.view(np.uint64) >> np.uint64(BLOCK_INDEX_SHIFT)).view(
            np.int64
        ) % len(blocks)
        return blocks[block_index] & mask == mask

    def may_contain(self, key: Column) -> Column:
        """Test a column of hashes for possible membership. The column must not contain nulls."""

        @arrow_udf("boolean")
        def probe(hashes: pa.Array) -> pa.Array:
            return pa.array(self.contains(hashes.to_numpy()))

        return probe(key)
