"""Join a large, possibly skewed table to a lookup table of unknown size."""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField, VariantType

from netlens.functions.columns import ColumnOrName, all_of, column, fill_null
from netlens.operators.parsing import add_columns_with_pushdown_barrier
from netlens.workspace import checkpoint, observe_metrics, get_shuffle_partitions

BROADCAST_BYTES_SETTING = "spark.netlens.lookup.broadcastBytes"
SALTS_SETTING = "spark.netlens.lookup.salts"

_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_MIN_SALTS = 8
_ROW_BYTES, _FIELD_BYTES = 32, 8
_HOT_KEY_FRACTION = 0.002
_BITS_PER_KEY = 16
_WORD_BITS = 64
_BLOCK_WORDS = 16


class Lookup:
    """A lookup table keyed by ``keys``, checkpointed and sized once for reuse across joins.

    Lookup tables grow with the network, and one server or sensor may account for a third of the input rows.
    Adaptive query execution (AQE) alone would shuffle those rows before detecting that the lookup is small, so
    its size is estimated up front:

    * Within the broadcast limit, the entries are broadcast to avoid shuffling the large side.
    * Above it, both sides are shuffled on the join keys and a salt, which spreads each key across several tasks.
      Salting also gives each side its own exchange, which AQE needs to split any remaining skewed partitions.
      AQE skips skew handling for a join whose input comes directly from an aggregation.

    Null keys never match; wrap the key in a struct for a null-safe join. Duplicate keys are allowed and produce
    one output row per matching entry.
    """

    def __init__(self, entries: DataFrame, keys: Sequence[str]) -> None:
        row_bytes = sum(
            map(_field_bytes, entries.schema), F.lit(_ROW_BYTES).cast("long")
        )
        entries, observation = observe_metrics(
            entries, bytes=fill_null(F.sum(row_bytes), 0)
        )
        self.keys = list(keys)
        self.entries = checkpoint(entries)
        total_bytes = observation.get["bytes"]
        self.is_empty: bool = total_bytes == 0
        self.fits_broadcast: bool = total_bytes <= _broadcast_limit(
            entries.sparkSession
        )
        self._requirements: list[Column] = []

    def requiring(self, condition: Column) -> Lookup:
        """Return a copy of this lookup with ``condition`` as an additional join predicate."""
        constrained = copy.copy(self)
        constrained._requirements = [*self._requirements, condition]
        return constrained

    def narrowed(self, condition: Column) -> Lookup:
        """Return a lookup filtered by ``condition``, re-estimating its size only if it was too large to broadcast."""
        if not self.fits_broadcast:
            return type(self)(self.entries.filter(condition), self.keys)
        filtered = copy.copy(self)
        filtered.entries = self.entries.filter(condition)
        return filtered

    def attach(
        self,
        df: DataFrame,
        on: Sequence[ColumnOrName] | None = None,
        how: str = "left",
        prefix: str = "",
        provided: Column | None = None,
    ) -> DataFrame:
        """Join the lookup to ``df``, adding its non-key columns with ``prefix`` prepended to their names.

        ``on`` gives the join keys in ``df`` and defaults to the lookup's key names. ``provided`` is an additional
        join predicate that may reference both sides.
        """
        key_aliases = [f"_lookup_key_{index}" for index in range(len(self.keys))]
        alias_by_key = dict(zip(self.keys, key_aliases))
        entries = self.entries.toDF(
            *(alias_by_key.get(name, prefix + name) for name in self.entries.columns)
        )
        left_keys = [column(left_key) for left_key in on or self.keys]
        conditions = [
            left_key == F.col(key)
            for left_key, key in zip(left_keys, key_aliases, strict=True)
        ]
        conditions += self._requirements
        if provided is not None:
            conditions.append(provided)
        if self.fits_broadcast:
            return df.join(F.broadcast(entries), all_of(conditions), how).drop(
                *key_aliases
            )

        num_row_salts, num_entry_salts = self._salt_counts(df, left_keys, key_aliases)
        salted = df.withColumn(
            "_row_salt", F.pmod(_row_hash(df), num_row_salts).cast("int")
        )
        replicated = entries.withColumn(
            "_entry_salt", F.explode(F.sequence(F.lit(0), num_entry_salts - 1))
        )
        conditions.append(F.col("_row_salt") == F.col("_entry_salt"))
        return salted.join(replicated.hint("merge"), all_of(conditions), how).drop(
            "_row_salt", "_entry_salt", *key_aliases
        )

    def matching(
        self, df: DataFrame, on: Sequence[ColumnOrName] | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` that match a lookup entry, using a left semi join."""
        return self.attach(df, on, how="left_semi")

    def aggregate_matching(
        self,
        df: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        on: Sequence[str] | None = None,
    ) -> DataFrame:
        """Aggregate the rows that match a lookup entry. The grouping columns must include the join keys.

        A broadcast semi join is cheap, so it runs first. A shuffle join runs after aggregation has reduced the row
        count, unless the input is streaming or the lookup has row-level join predicates.
        """
        if self.fits_broadcast or df.isStreaming or self._requirements:
            return aggregate(self.matching(df, on))
        return self.matching(aggregate(df), on)

    def distinct_matching(
        self,
        df: DataFrame,
        on: Sequence[str] | None = None,
        columns: Sequence[str] = ("*",),
    ) -> DataFrame:
        """Select ``columns`` from the rows that match a lookup entry and deduplicate the result."""
        return self.aggregate_matching(
            df, lambda input_df: input_df.select(*columns).distinct(), on
        )

    def _salt_counts(
        self, df: DataFrame, left_keys: list[Column], entry_keys: list[str]
    ) -> tuple[Column, Column]:
        """Return the salt counts for the input and lookup sides. The counts must agree for equal keys."""
        # Entries are replicated once per salt, so the salt count grows sublinearly with the partition count.
        default_salts = max(
            math.isqrt(get_shuffle_partitions(df.sparkSession)), _MIN_SALTS
        )
        num_salts = F.lit(
            int(df.sparkSession.conf.get(SALTS_SETTING, str(default_salts)))
        )
        return num_salts, num_salts


class HotKeyLookup(Lookup):
    """A lookup that salts only hot keys, for tables about as large as the input and too costly to replicate in full.

    If it is too large to broadcast, an extra pass over the input finds up to 500 hot keys, which are salted across
    all shuffle partitions. The input should therefore be cheap to rescan and cannot be a streaming DataFrame.
    """

    def _salt_counts(
        self, df: DataFrame, left_keys: list[Column], entry_keys: list[str]
    ) -> tuple[Column, Column]:
        cast_keys = (
            left_key.cast(self.entries.schema[key].dataType)
            for left_key, key in zip(left_keys, self.keys)
        )
        row_hash = F.xxhash64(*cast_keys)
        entry_hash = F.xxhash64(*entry_keys)
        hot_hashes = find_hot_key_hashes(df, row_hash)
        num_partitions = get_shuffle_partitions(df.sparkSession)
        return F.when(row_hash.isin(hot_hashes), num_partitions).otherwise(1), F.when(
            entry_hash.isin(hot_hashes), num_partitions
        ).otherwise(1)


class KeyBloomFilter:
    """A Bloom filter over the ``keys`` of any number of entries, used to prefilter a large table before a shuffle.

    It uses two bytes per entry for a false positive rate of about 1%. Its size is capped at the broadcast limit,
    beyond which the rate rises. If broadcasting is disabled, all rows pass. The entries are scanned twice.
    """

    def __init__(self, entries: DataFrame, keys: Sequence[str]) -> None:
        self._types = {key: entries.schema[key].dataType for key in keys}
        max_blocks = _broadcast_limit(entries.sparkSession) // (
            _ROW_BYTES + _BLOCK_WORDS * _FIELD_BYTES
        )
        self._size = min(
            entries.count() * _BITS_PER_KEY // (_WORD_BITS * _BLOCK_WORDS) + 1,
            max_blocks,
        )
        if self._size > 0:
            block_index, word_index, bitmask = self._place()
            words = (
                F.bit_or(F.when(word_index == index, bitmask).otherwise(0))
                for index in range(_BLOCK_WORDS)
            )
            blocks = (
                self._hashed(entries)
                .groupBy(block_index.alias("_block"))
                .agg(F.array(*words).alias("_words"))
            )
            self._blocks = checkpoint(blocks)

    def sift(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass the Bloom filter: all true matches, plus any false positives."""
        if self._size <= 0:
            return df
        block_index, word_index, bitmask = self._place()
        might_contain = (block_index == F.col("_block")) & (
            F.get("_words", word_index).bitwiseAND(bitmask) == bitmask
        )
        return (
            self._hashed(df)
            .join(F.broadcast(self._blocks), might_contain, "left_semi")
            .drop("_hash")
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        return add_columns_with_pushdown_barrier(
            df,
            _hash=F.xxhash64(
                *(F.col(key).try_cast(dtype) for key, dtype in self._types.items())
            ),
        )

    def _place(self) -> tuple[Column, Column, Column]:
        """Derive a key's block index, word index and three-bit mask from disjoint bit ranges of its hash."""

        def extract_bits(offset: int, base: int) -> Column:
            return (
                F.shiftrightunsigned("_hash", offset).bitwiseAND(base - 1).cast("int")
            )

        one = F.lit(1).cast("long")
        bit1, bit2, bit3 = (
            F.call_function("shiftleft", one, extract_bits(offset, _WORD_BITS))
            for offset in (0, 6, 12)
        )
        block_index = F.shiftrightunsigned("_hash", 24) % self._size
        return (
            block_index,
            extract_bits(18, _BLOCK_WORDS),
            bit1.bitwiseOR(bit2).bitwiseOR(bit3),
        )


def find_hot_key_hashes(df: DataFrame, key_hash: Column) -> list[int]:
    """Return up to 500 ``key_hash`` values: all that occur in at least 0.2% of rows, plus possible false positives."""
    return (
        df.select(key_hash.alias("key"))
        .freqItems(["key"], _HOT_KEY_FRACTION)
        .first()[0]
    )


def _field_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, StringType):
        return fill_null(F.octet_length(field.name), 0) + _FIELD_BYTES
    if isinstance(field.dataType, AtomicType):
        return _FIELD_BYTES
    return fill_null(F.octet_length(F.to_json(field.name)), 0) + _FIELD_BYTES


def _broadcast_limit(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def _row_hash(df: DataFrame) -> Column:
    """Hash the row's scalar columns, including the partition ID to spread out identical rows.

    Unlike a random number or a row counter, both inputs are stable across task retries.
    """
    scalar_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return F.xxhash64(F.spark_partition_id(), *scalar_columns)
