"""Semi and anti joins against a key set of any size in bounded memory, pre-filtered to avoid shuffling non-matches."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, struct

from flightmart.operators.joins import salted_join
from flightmart.operators.sizing import broadcast_limit, file_bytes, fits_broadcast

# Estimated sizes of a key and a Bloom filter word for the broadcast limit. On disk, a key can take a single byte.
_BYTES_PER_KEY = 100
_BYTES_PER_WORD = 16

_KEYS_PER_WORD = 4
_MAX_BITS_PER_KEY = 4

KeyFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter stored as a table of 64-bit words. Each key sets a few bits in a single word."""

    types: Mapping[str, str]
    words: int
    bits_per_key: int
    table: DataFrame | None = None

    def filled(self, keys: DataFrame, persist: KeyFilter) -> "BloomFilter":
        table = (
            keys.select(*self._place())
            .groupBy("_word")
            .agg(bit_or("_bits").alias("_set"))
        )
        return replace(self, table=persist(table))

    def rows(self, df: DataFrame, passing: bool) -> DataFrame:
        """Return the rows that might match a key if `passing` is true, otherwise those that definitely do not."""
        joined = df.select("*", *self._place()).join(
            broadcast(self.table), "_word", "left"
        )
        return joined.filter(
            expr("(coalesce(_set, 0) & _bits) = _bits") == passing
        ).select(*df.columns)

    def _place(self) -> tuple[Column, Column]:
        """Return a key's word index, from the high bits of its hash, and its bitmask, from six low bits per set bit."""
        key_hash = f"xxhash64({', '.join(f'try_cast({name} AS {dtype})' for name, dtype in self.types.items())})"
        masks = (
            f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
            for i in range(self.bits_per_key)
        )
        word_index = (
            f"pmod(shiftright({key_hash}, {6 * _MAX_BITS_PER_KEY}), {self.words})"
        )
        return expr(word_index).alias("_word"), expr(" | ".join(masks)).alias("_bits")


@dataclass(frozen=True)
class KeySet:
    """A set of keys that rows are matched against with null-safe equality on all key columns.

    A small set is broadcast. For a larger one, only a Bloom filter capped at the broadcast limit is broadcast. Rows
    that pass it are shuffle-joined to the actual keys, so the result is exact at any false positive rate.
    """

    keys: DataFrame
    is_small: bool
    bloom: BloomFilter | None = None

    @classmethod
    def of(cls, keys: DataFrame, persist: KeyFilter = lambda df: df) -> "KeySet":
        """Build a key set, sizing it by row count because keys compress too well for file size to predict memory use.

        If the set is used more than once, pass `persist` to materialize the Bloom filter.
        """
        max_bytes = broadcast_limit(keys)
        if max_bytes < _BYTES_PER_WORD:
            return cls(keys, is_small=False)
        if fits_broadcast(keys) and file_bytes(keys) * _BYTES_PER_KEY <= max_bytes:
            return cls(keys, is_small=True)
        num_keys = keys.count()
        if num_keys * _BYTES_PER_KEY <= max_bytes:
            return cls(keys, is_small=True)
        num_words = min(
            math.ceil(num_keys / _KEYS_PER_WORD), max_bytes // _BYTES_PER_WORD
        )
        bits_per_key = min(
            round(math.log(2) * 64 * num_words / num_keys), _MAX_BITS_PER_KEY
        )
        return cls(
            keys,
            False,
            (
                BloomFilter(dict(keys.dtypes), num_words, bits_per_key).filled(
                    keys, persist
                )
                if bits_per_key
                else None
            ),
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the matching rows without shuffling them. May include false positives unless the set is small."""
        if self.is_small:
            return self._join(df, "left_semi", None)
        return self.bloom.rows(df, passing=True) if self.bloom else df

    def matches(self, df: DataFrame, salt_by: str | None = None) -> DataFrame:
        """Return the rows that match a key. In a shuffle join, hot keys are salted by the `salt_by` column."""
        candidates = self.candidates(df)
        return (
            candidates
            if self.is_small
            else self._join(candidates, "left_semi", salt_by)
        )

    def misses(
        self, df: DataFrame, salt_by: str | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the unmatched rows in two parts: those ruled out map-side, and those that needed a shuffle."""
        if self.is_small:
            return self._join(df, "left_anti", None), df.limit(0)
        definite_misses = (
            self.bloom.rows(df, passing=False) if self.bloom else df.limit(0)
        )
        return definite_misses, self._join(self.candidates(df), "left_anti", salt_by)

    def _join(self, df: DataFrame, how: str, salt_by: str | None) -> DataFrame:
        """Join `df` to the keys. The hints also stop Spark from broadcasting a large set based on its size estimate."""
        key_cols = self.keys.columns
        if salt_by and not self.is_small:
            packed = df.withColumn("_keys", struct(*key_cols))
            lookup_keys = self.keys.select(
                struct("*").cast(dict(packed.dtypes)["_keys"]).alias("_keys")
            )
            return salted_join(
                packed, lookup_keys.hint("merge"), ["_keys"], how, salt_by
            ).drop("_keys")
        lookup_keys = self.keys.toDF(*(f"_wanted_{name}" for name in key_cols))
        join_condition = expr(
            " AND ".join(f"{name} <=> _wanted_{name}" for name in key_cols)
        )
        return df.join(
            lookup_keys.hint("broadcast" if self.is_small else "merge"),
            join_condition,
            how,
        )
