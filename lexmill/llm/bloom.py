"""A Bloom filter stored as a DataFrame, used to avoid shuffling rows that cannot match a large table.

The filter is blocked: all bits of a key are in one 64-bit word (Putze, Sanders and Singler 2007). Each row holds one
word, so a membership test is a single broadcast join that uses only built-in functions.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.plans.lookups import get_broadcast_limit
from lexmill.plans.staging import Measured

_BYTES_PER_WORD = 16
_BITS_PER_KEY = 3
# These loads give false positive rates of about 2% and 30%, respectively.
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 6, 24


@dataclass(frozen=True)
class BloomFilter:
    """A filter of ``words`` 64-bit words. ``table`` stores the index (``word``) and ``bits`` of each nonzero word."""

    table: DataFrame
    words: int

    @classmethod
    def of(cls, keys: Measured, column: str) -> "BloomFilter | None":
        """Build a filter within the broadcast limit. Return None if there are no keys or too many to filter well."""
        num_words = min(
            math.ceil(keys.rows / _KEYS_PER_WORD),
            get_broadcast_limit(keys.frame.sparkSession) // _BYTES_PER_WORD,
        )
        if not 0 < keys.rows <= num_words * _MOST_KEYS_PER_WORD:
            return None
        word_index, mask = _word_index_and_mask(column, num_words)
        return cls(
            keys.frame.groupBy(word_index.alias("word")).agg(
                F.bit_or(mask).alias("bits")
            ),
            num_words,
        )

    def sift(self, df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that might match a key and rows that definitely do not."""
        word_index, mask = _word_index_and_mask(column, self.words)
        might_contain = (self.table["word"] == word_index) & (
            self.table["bits"].bitwiseAND(mask) == mask
        )
        return tuple(
            df.join(F.broadcast(self.table), might_contain, how)
            for how in ("semi", "anti")
        )


def _word_index_and_mask(column: str, num_words: int) -> tuple[Column, Column]:
    bit_positions = (
        F.pmod(F.xxhash64(F.lit(seed), column), F.lit(64)).cast("int")
        for seed in range(_BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    return F.pmod(F.xxhash64(column), F.lit(num_words)), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), bit_masks
    )
