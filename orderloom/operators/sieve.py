"""A Bloom filter that separates definite non-matches from candidate rows without shuffling them.

The filter is a table of 64-bit words, and each key sets three bits in one word. Its size is bounded
regardless of the number of keys, so it can always be broadcast. More keys only raise the false
positive rate, and candidates must still go through an exact check.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import unique_column_name

BITMAP_WORDS = 1 << 19


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter on ``key``. Key types must match between the build and probe sides."""

    hashes: DataFrame
    key: Sequence[str]
    words: int = BITMAP_WORDS

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> "Sieve":
        """Build a filter from the keys in ``df``."""
        return cls(df.select(F.xxhash64(*key).alias("hash")), key)

    @classmethod
    def of_repeats(cls, df: DataFrame, key: Sequence[str]) -> "Sieve":
        """Build a filter from the duplicate keys in ``df``. Null keys compare as equal."""
        return cls(
            cls.of(df, key).hashes.groupBy("hash").count().where("count > 1"), key
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return self._join(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the definite non-matches: all rows that are not ``candidates``."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        word_col = unique_column_name("_word", df)
        mask_col = unique_column_name("_mask", df)
        word_index, bitmask = self._bits_of(F.col("hash"))
        bitmap = self.hashes.groupBy(word_index.alias(word_col)).agg(
            F.bit_or(bitmask).alias(mask_col)
        )
        word_index, bitmask = self._bits_of(F.xxhash64(*self.key))
        might_contain = (word_index == F.col(word_col)) & (
            bitmask.bitwiseAND(F.col(mask_col)) == bitmask
        )
        return df.join(F.broadcast(bitmap), might_contain, how)

    def _bits_of(self, key_hash: Column) -> tuple[Column, Column]:
        """Return the word index and bitmask for a key hash."""
        positions = (
            F.shiftrightunsigned(key_hash, shift).bitwiseAND(63)
            for shift in (46, 52, 58)
        )
        first, second, third = map(bit_at, positions)
        return F.pmod(key_hash, F.lit(self.words)), first.bitwiseOR(second).bitwiseOR(
            third
        )


def bit_at(place: Column) -> Column:
    """Return a 64-bit mask with only the bit at position ``place`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place.cast("int"))
