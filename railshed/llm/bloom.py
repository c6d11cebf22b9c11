"""A Bloom filter implemented with built-in DataFrame functions, for pruning rows before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railshed.llm.dataflow import store

_WORDS_PER_KEY = 2


def _word_index(key: str, n_words: int) -> Column:
    return F.pmod(F.shiftright(key, 18), F.lit(n_words)).cast("int")


def _bit_mask(key: str) -> Column:
    return F.expr(
        " | ".join(
            f"shiftleft(1L, INT(shiftright({key}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over 64-bit hashes.

    ``bits`` is a single-row DataFrame holding an array of ``n_words`` words. Each key sets three bits in one word.
    """

    bits: DataFrame
    n_words: int

    @classmethod
    def of(cls, keys: DataFrame, max_bytes: int) -> BloomFilter:
        """Build a filter from a single-column DataFrame of hashes, which is scanned twice.

        An undersized filter only increases the false positive rate.
        """
        (key,) = keys.columns
        n_words = max(1, min(_WORDS_PER_KEY * keys.count(), max_bytes // 8))
        key_masks = keys.select(
            _word_index(key, n_words).alias("word"), _bit_mask(key).alias("mask")
        )
        zero_masks = keys.sparkSession.range(n_words).selectExpr(
            "INT(id) AS word", "0L AS mask"
        )
        words = (
            key_masks.union(zero_masks)
            .groupBy("word")
            .agg(F.bit_or("mask").alias("mask"))
        )
        sorted_words = F.sort_array(F.collect_list(F.struct("word", "mask")))
        return cls(store(words.agg(sorted_words["mask"].alias("bits"))), n_words)

    def may_hold(self, key: str) -> Column:
        """Test a hash column for membership. False positives are possible, but false negatives are not."""
        return F.get(self.bits.scalar(), _word_index(key, self.n_words)).bitwiseAND(
            _bit_mask(key)
        ) == _bit_mask(key)
