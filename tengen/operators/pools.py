"""Player pools: connected components of the graph of players linked by games."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tengen.operators.components import connected_components
from tengen.operators.joins import Lookup
from tengen.operators.players import with_pair
from tengen.sources.scratch import save


def player_pools(deliveries: DataFrame) -> DataFrame:
    """Return the pool and pool size for each player who has an opponent.

    A pool is named after its lexicographically smallest player. All deliveries contribute edges, not just the latest.
    """
    edges = with_pair(deliveries.filter(col("black_player") != col("white_player")))
    members = connected_components(edges.select("player_a", "player_b").distinct()).rows
    pools = save(
        members.groupBy("leader").agg(
            F.min("node").alias("name"), count("*").alias("size")
        ),
        "pools",
    )
    joined = Lookup(members, "leader").fetch(
        members, "leader", pools, "leader", pool="name", pool_size="size"
    )
    return joined.select(col("node").alias("player"), "pool", "pool_size")
