"""Running sums and maxima per key, for keys with too many rows for a single task.

``Window.partitionBy(key)`` sends all of a key's rows to one task. This module instead range-partitions the rows
into blocks of roughly equal size, regardless of key boundaries. A window runs within each block, and each key's
aggregates from earlier blocks are joined in from a small carry-over table.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    spark_partition_id,
    zeroifnull,
)

from tengen.sources.scratch import save


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by the non-null column ``key`` and sorted by ``order``, which must be unique within each key."""

    key: str
    order: tuple[str, ...]

    def split(
        self,
        df: DataFrame,
        pre_aggregate: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Range-partition the rows and add a ``block`` column that is non-decreasing within each key.

        Spark picks range bounds by sampling, so the result is materialized to keep the blocks stable across reads.
        ``pre_aggregate`` can merge adjacent rows within a block before materialization.
        """
        blocks = df.repartitionByRange(self.key, *self.order).withColumn(
            "block", spark_partition_id()
        )
        return save(pre_aggregate(blocks) if pre_aggregate else blocks, "timeline").rows

    def within_block(self) -> WindowSpec:
        """Return an ordered window partitioned by key and block."""
        return Window.partitionBy(self.key, "block").orderBy(*self.order)

    def with_prior(
        self,
        blocks: DataFrame,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add sums and maxima over each key's strictly preceding rows. The first row gets sums of 0 and null maxima."""
        aggregates = {name: (F.sum, value) for name, value in (sums or {}).items()}
        aggregates |= {name: (F.max, value) for name, value in (maxima or {}).items()}

        preceding_blocks = (
            Window.partitionBy(self.key)
            .orderBy("block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover_cols = {
            f"carried_{name}": agg_fn(name).over(preceding_blocks)
            for name, (agg_fn, _) in aggregates.items()
        }
        carryover = (
            blocks.groupBy("block", self.key)
            .agg(
                *(
                    agg_fn(value).alias(name)
                    for name, (agg_fn, value) in aggregates.items()
                )
            )
            .withColumns(
                carryover_cols | {"continues": count("*").over(preceding_blocks) > 0}
            )
            .filter("continues")
            .select("block", self.key, *carryover_cols)
        )

        preceding_rows = self.within_block().rowsBetween(Window.unboundedPreceding, -1)
        prior_cols = []
        for name, (agg_fn, value) in aggregates.items():
            in_block = agg_fn(value).over(preceding_rows)
            carried = col(f"carried_{name}")
            prior = (
                zeroifnull(in_block) + zeroifnull(carried)
                if agg_fn is F.sum
                else greatest(in_block, carried)
            )
            prior_cols.append(prior.alias(name))
        # Only a block's first key can continue from an earlier block, so the broadcast has at most one row per block.
        return blocks.join(broadcast(carryover), ["block", self.key], "left").select(
            *blocks.columns, *prior_cols
        )
