"""Helpers for identifying input rows and joining on heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pitchflow.session import materialize

HOT_KEYS = 10_000
ROWS_PER_SALT = 10_000


def get_unused_column_name(rows: DataFrame, name: str = "_scratch") -> str:
    """Return a column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def document_key() -> Column:
    """Return a 96-bit hash key that distinguishes documents even when `doc_id` is duplicated or null.

    Rows with the same id and text get the same key.
    """
    return struct(
        xxhash64("doc_id", "text").alias("number"), F.hash("text").alias("checksum")
    )


class SaltedRows:
    """Salted rows for joins with lookup tables whose values are too large to broadcast, even for just the hot keys.

    A key with more than `ROWS_PER_SALT` rows is salted across several tasks, and its lookup values are replicated
    to each. Up to `HOT_KEYS` keys are salted, so no key beyond that limit holds more than 1 / `HOT_KEYS` of the rows.
    """

    def __init__(self, rows: DataFrame, key: str):
        self.rows, self.key = rows, key
        self._salt = salt_column = get_unused_column_name(rows, "_salt")
        salt_counts = rows.groupBy(key).agg(
            ceil(count("*") / ROWS_PER_SALT).alias(salt_column)
        )
        self._n_salts = broadcast(
            materialize(
                salt_counts.filter(col(salt_column) > 1)
                .orderBy(desc(salt_column))
                .limit(HOT_KEYS)
            )
        )
        # Salt by partition id so that a retried task assigns the same salts regardless of row order.
        salt = zeroifnull(spark_partition_id() % col(salt_column))
        self._salted = rows.join(self._n_salts, key, "left").withColumn(
            salt_column, salt
        )

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join `lookup` on the key (`inner` or `left`). Joins that keep the same columns reuse one shuffle of the rows."""
        all_salts = explode(sequence(lit(0), zeroifnull(col(self._salt) - 1)))
        replicated_lookup = lookup.join(self._n_salts, self.key, "left").withColumn(
            self._salt, all_salts
        )
        return self._salted.join(
            replicated_lookup.hint("merge"), [self.key, self._salt], how
        ).drop(self._salt)


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the columns of `lookup` to `rows` using a skew-resistant `left` or `inner` join.

    `lookup` must have one row per key, with that key's row count in `rows` as `n_rows`. It is read twice, so
    it should be materialized. Its `HOT_KEYS` most frequent keys are broadcast, and the rows that match them
    stay spread across partitions. No remaining key can then hold more than 1 / `HOT_KEYS` of the rows.
    """
    value_columns = [column for column in lookup.columns if column not in keys]
    hot_lookup = (
        lookup.orderBy(desc("n_rows"), *keys)
        .limit(HOT_KEYS)
        .select(*keys, struct(*value_columns).alias("_hot"))
    )
    cold_lookup = lookup.select(*keys, struct(*value_columns).alias("_cold"))
    enriched = rows.join(broadcast(hot_lookup), list(keys), "left")
    salt = when(col("_hot").isNull(), -1).otherwise(spark_partition_id())
    enriched = enriched.withColumn("_salted", struct(*keys, salt.alias("_salt")))
    cold_lookup = cold_lookup.select(
        struct(*keys, lit(-1).alias("_salt")).alias("_salted"), "_cold"
    )
    # A leading numeric join key lets Spark radix sort both sides instead of comparing structs.
    enriched, cold_lookup = (
        df.withColumn("_lead", F.hash("_salted")) for df in (enriched, cold_lookup)
    )
    matched_values = coalesce("_hot", "_cold")
    joined = enriched.join(cold_lookup.hint("merge"), ["_lead", "_salted"], "left")
    if how == "inner":
        joined = joined.filter(matched_values.isNotNull())
    return joined.select(
        *rows.columns,
        *(matched_values[column].alias(column) for column in value_columns),
    )
