"""Shortest paths to the most active player (the anchor) in the directed winner-to-loser graph.

A shortest path never backtracks, so its next edge is fixed at any player with exactly one outgoing edge besides
the one to the previous player. These non-branching chains are compressed by pointer jumping in O(log n) iterations.
A frontier-based search then runs over weighted edges that span each chain in one hop, pruning edges as soon as they
can no longer improve a distance. Every iteration is materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from tengen.operators.joins import Lookup
from tengen.operators.players import decided_contests, with_pair
from tengen.sources.scratch import MaterializedTable, read_union, release, save


def _lookup_columns(
    rows: DataFrame, key: str, table: MaterializedTable, **columns: str
) -> DataFrame:
    """Add columns from a lookup table, using its first column as the join key."""
    return Lookup(rows, key).fetch(rows, key, table, table.rows.columns[0], **columns)


def _win_edge(player: str, loser: Column) -> Column:
    return struct(col(player).alias("player"), loser.alias("beaten"))


def _compress_chains(edges: DataFrame) -> MaterializedTable:
    """Return ``(win, last, steps)`` rows with the last edge and length of the non-branching chain after each edge.

    A closed cycle has no last edge. Pointer jumping stops once only such edges are still advancing, which is safe
    because the search never reaches them.
    """
    adjacency = edges.groupBy("player").agg(
        array(F.min("beaten"), F.max("beaten")).alias("beaten"), count("*").alias("n")
    )
    successors = save(adjacency.filter(col("n") <= 2), "options")
    next_players = array_except("options", array("player"))
    initial_jumps = (
        _lookup_columns(edges, "beaten", successors, options="beaten")
        .filter(size(next_players) == 1)
        .select(
            "win",
            _win_edge("beaten", next_players[0]).alias("last"),
            lit(1).cast("long").alias("steps"),
        )
    )
    jumps = save(initial_jumps, "shortcuts", n_moving=count("*"))
    prev_n_moving = None
    successors.release()
    while jumps.measured["n_moving"] not in (0, prev_n_moving):
        prev_jumps = jumps
        prev_n_moving = jumps.measured["n_moving"]
        doubled_jumps = _lookup_columns(
            prev_jumps.rows, "last", prev_jumps, beyond="last", further="steps"
        ).select(
            "win",
            coalesce("beyond", "last").alias("last"),
            (col("steps") + zeroifnull("further")).alias("steps"),
            col("beyond").isNotNull().alias("moved"),
        )
        jumps = save(doubled_jumps, "shortcuts", n_moving=count_if("moved"))
        prev_jumps.release()
    return jumps


def _find_shortest_distances(
    edges: MaterializedTable, anchor: DataFrame
) -> MaterializedTable:
    """Return ``(player, distance)`` rows for players who can reach the anchor via ``(player, target, steps)`` edges.

    Each frontier holds the players whose distance decreased in that iteration. An edge's ``best`` column tracks
    the shortest distance found so far for its source player.
    """
    metrics = {"nearest": F.min("distance")}
    frontiers = [
        save(anchor.withColumn("distance", lit(0).cast("long")), "frontier", **metrics)
    ]
    lookup = Lookup(edges.rows, "player", "target")
    active_edges = edges.rows.withColumn("best", lit(None).cast("long"))
    stale_tables = []
    while True:
        new_distance = col("distance") + col("steps")
        candidates = lookup.fetch(
            active_edges, "target", frontiers[-1], "player", distance="distance"
        )
        improved = candidates.filter(new_distance < coalesce("best", new_distance + 1))
        frontiers.append(
            save(
                improved.groupBy("player").agg(F.min(new_distance).alias("distance")),
                "frontier",
                **metrics,
            )
        )
        if (min_distance := frontiers[-1].measured["nearest"]) is None:
            break
        updated = lookup.fetch(
            active_edges, "player", frontiers[-1], "player", own="distance"
        )
        updated = updated.withColumn("best", coalesce("own", "best")).drop("own")
        remaining = save(
            updated.filter(
                col("best").isNull() | (col("best") > min_distance + col("steps"))
            ),
            "ways",
        )
        release(*stale_tables)
        active_edges = remaining.rows
        stale_tables = [remaining]
    distances = save(
        read_union(frontiers)
        .groupBy("player")
        .agg(F.min("distance").alias("distance")),
        "reached",
    )
    release(*frontiers, *stale_tables)
    return distances


def compute_win_chains(deliveries: DataFrame) -> DataFrame:
    """Return each player's distance in wins to the most active player, and the next player on the shortest path.

    Both are null for players with no path.
    """
    games = with_pair(decided_contests(deliveries))
    loser = when(col("victor") == col("player_a"), col("player_b")).otherwise(
        col("player_a")
    )
    edges = save(
        games.groupBy(col("victor").alias("player"), loser.alias("beaten")).count(),
        "wins",
    ).rows
    activity = edges.select(explode(array("player", "beaten")).alias("player"), "count")
    most_active = F.min(struct(-col("n_games"), "player"))["player"]
    players = save(
        activity.groupBy("player").agg(F.sum("count").alias("n_games")),
        "players",
        anchor=most_active,
    )
    is_anchor = col("player") == players.measured["anchor"]

    edges = edges.filter(~is_anchor).withColumn(
        "win", _win_edge("player", col("beaten"))
    )
    jumps = _compress_chains(edges)
    weighted_edges = (
        _lookup_columns(edges, "win", jumps, last="last", steps="steps")
        .groupBy("player", coalesce("last.beaten", "beaten").alias("target"))
        .agg(F.min(zeroifnull("steps") + 1).alias("steps"))
    )
    edge_table = save(weighted_edges, "ways")
    distances = _find_shortest_distances(
        edge_table, players.rows.filter(is_anchor).select("player")
    )
    release(jumps, edge_table)

    nearest = F.min(struct("distance", "beaten"))
    next_hops = (
        _lookup_columns(edges, "beaten", distances, distance="distance")
        .filter(col("distance").isNotNull())
        .groupBy("player")
        .agg(
            (nearest["distance"] + 1).cast("int").alias("distance"),
            nearest["beaten"].alias("via"),
        )
    )
    distance = when(is_anchor, 0).otherwise(col("distance"))
    return players.rows.join(next_hops, "player", "left").select(
        "player", distance.alias("distance"), "via"
    )
