"""Lookup joins for skewed data, where a few hot keys, such as a bot account, appear in a large share of rows."""

import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tengen.sources.scratch import MaterializedTable, FilteredTables, save


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


class Lookup:
    """Joins columns from materialized lookup tables that have one or a few rows per key.

    Tables within the session's broadcast threshold are broadcast. Larger tables use a salted shuffle join: rows
    with hot keys are spread across tasks, and the matching lookup rows are replicated for each salt.
    Hot keys are detected once, from ``key_columns`` of ``rows``, and only if a shuffle join is needed.
    """

    def __init__(self, rows: DataFrame, *key_columns: str) -> None:
        self._rows, self._key_columns = rows, key_columns

    @cached_property
    def _hot_keys(self) -> DataFrame:
        """Return ``(hot_key, n_salts)`` for keys, including null, that exceed half an average shuffle partition."""
        n_buckets = 2 * int(
            self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        keys = self._rows.select(explode(array(*self._key_columns)).alias("hot_key"))
        key_counts = save(
            keys.groupBy("hot_key").count(), "key-counts", total=F.sum("count")
        )
        n_salts = ceil(col("count") * n_buckets / key_counts.measured["total"]).alias(
            "n_salts"
        )
        hot_keys = save(
            key_counts.rows.select("hot_key", n_salts).filter(col("n_salts") > 1),
            "hot-keys",
        )
        key_counts.release()
        return hot_keys.rows

    def _with_salt_count(self, rows: DataFrame, key: str) -> DataFrame:
        # Safe to broadcast: there are fewer than two hot keys per shuffle partition, regardless of data size.
        joined = rows.join(
            broadcast(self._hot_keys), col(key).eqNullSafe(col("hot_key")), "left"
        )
        return joined.drop("hot_key").fillna({"n_salts": 1})

    def fetch(
        self,
        rows: DataFrame,
        key: str,
        table: MaterializedTable | FilteredTables,
        table_key: str,
        **columns: str
    ) -> DataFrame:
        """Left-join ``rows.key`` to ``table.table_key``. ``columns`` maps output names to lookup table columns."""
        lookup = table.rows.select(table_key, *columns.values()).toDF(key, *columns)
        if table.size_bytes <= _get_broadcast_threshold(rows.sparkSession):
            return rows.join(broadcast(lookup), key, "left")
        salted = self._with_salt_count(rows, key).withColumn(
            "salt", pmod(xxhash64(*rows.columns), "n_salts") + 1
        )
        replicated = self._with_salt_count(lookup, key).withColumn(
            "salt", explode(sequence(lit(1), "n_salts"))
        )
        return salted.join(replicated.drop("n_salts"), [key, "salt"], "left").drop(
            "salt", "n_salts"
        )
