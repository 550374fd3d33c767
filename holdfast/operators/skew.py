"""Salting utilities for skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.runtime import MAX_SMALL_TABLE_ROWS, materialize, get_shuffle_partitions

# Keep this small: key sets too large to broadcast are replicated once per salt value.
_JOIN_SALTS = 32


def salt(spark: SparkSession, column: str) -> Column:
    """Hash ``column`` into a salt that spreads one key evenly across all shuffle partitions."""
    return F.pmod(F.xxhash64(column), F.lit(4 * get_shuffle_partitions(spark)))


class KeySet:
    """Distinct keys, materialized and counted once, for filtering a large and possibly skewed table.

    Small key sets are broadcast to avoid shuffling the table. Larger ones use a join salted by
    input partition ID, which splits a hot key even if its rows are exact duplicates.
    """

    def __init__(
        self, keys: DataFrame, max_broadcast_rows: int = MAX_SMALL_TABLE_ROWS
    ) -> None:
        self.keys = materialize(keys)
        self.count = self.keys.count()
        self.is_small = self.count <= max_broadcast_rows

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (left semi join)."""
        return self._join(df, "left_semi") if self.count else df.filter("false")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (left anti join)."""
        return self._join(df, "left_anti") if self.count else df

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self.is_small:
            return df.join(F.broadcast(self.keys), self.keys.columns, how).select(
                *df.columns
            )
        salted_df = df.withColumn(
            "_salt", F.pmod(F.spark_partition_id(), F.lit(_JOIN_SALTS))
        )
        salted_keys = self.keys.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(_JOIN_SALTS - 1)))
        )
        return salted_df.join(salted_keys, salted_keys.columns, how).select(*df.columns)
