"""A bounded-size Bloom filter for pre-filtering rows that cannot match in a join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS_PER_VALUE = 256
_MAX_ADDRESS_BITS = 28


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter that sets two bits per value, indexed by the two halves of a 64-bit hash.

    Its size is capped at 32 MB. Beyond that, more values raise the false positive rate but never cause
    false negatives.
    """

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, hash_column: str) -> BloomFilter:
        """Build the filter in Spark from a column of uniformly distributed hashes."""
        num_bits = 1 << min(
            (max(df.count(), 1) * _BITS_PER_VALUE).bit_length(), _MAX_ADDRESS_BITS
        )
        halves = F.array(F.col(hash_column), F.shiftright(hash_column, 32))
        bits_df = df.select(F.explode(halves).alias("half")).select(
            F.pmod("half", F.lit(num_bits)).alias("address")
        )
        word = F.bit_or(
            F.call_function(
                "shiftleft",
                F.lit(1).cast("bigint"),
                (F.col("address") % 64).cast("int"),
            )
        )
        nonzero_words = (
            bits_df.groupBy(F.shiftright("address", 6).alias("place"))
            .agg(word.alias("word"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, "<i8")
        words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
        return cls(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible, but false negatives are not."""
        signed_hashes = hashes.view(np.int64)
        might_contain = self._is_set(signed_hashes)
        might_contain[might_contain] = self._is_set(signed_hashes[might_contain] >> 32)
        return might_contain

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        return (
            self.words[(hashes >> 6) & (len(self.words) - 1)] >> (hashes & 63)
        ) & 1 == 1
