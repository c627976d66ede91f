"""Partition player pairs into blocks once, so that each fitting iteration shuffles only strengths, not pairs.

Each pair has two sides, one per player, and a block stores the sides of its own players. In each iteration, a block
sends every other block the deduplicated strengths it needs. Sender and receiver both order these by player name, so
messages contain only values, without keys: at most two per pair.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from tengen.session import cached, register_pickle_by_value

register_pickle_by_value(__name__)

# Target number of pair sides per block, and the minimum when splitting further to use idle cores.
_BLOCK_SIDES = 1_000_000
_MIN_BLOCK_SIDES = 50_000

_LAYOUT = "block int, players array<string>, routes binary, scores binary"
# Sentinel sender ID for the message a block sends to itself with its own players' strengths.
_OWN = -1


def _encode_names(names: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    unique_names = pc.unique(names).sort()
    return unique_names, pc.index_in(names, unique_names).to_numpy()


def _serialize_columns(*columns: np.ndarray) -> bytes:
    return np.array(columns, "<i4").tobytes()


def _deserialize_columns(layout: pa.Table, name: str, n_columns: int) -> np.ndarray:
    return np.frombuffer(layout[name][0].as_buffer(), "<i4").reshape(n_columns, -1)


def _build_block_layout(sides: pa.Table) -> pa.Table:
    players, player_indices = _encode_names(sides["player"])
    block_prefix = sides["other_block"].to_numpy().astype(np.int64) << 32
    route_keys = np.unique(block_prefix | player_indices)
    _, opponent_indices = np.unique(
        block_prefix | _encode_names(sides["opponent"])[1], return_inverse=True
    )
    routes = _serialize_columns(*np.divmod(route_keys, 1 << 32))
    scores = _serialize_columns(
        player_indices,
        opponent_indices,
        sides["wins"].to_numpy(),
        sides["losses"].to_numpy(),
    )
    names = pa.ListArray.from_arrays([0, len(players)], players)
    return pa.table(
        {
            "block": sides["block"][:1],
            "players": names,
            "routes": [routes],
            "scores": [scores],
        }
    )


def _build_strength_messages(layout: pa.Table, rated: pa.Table) -> pa.Table:
    block_id, (targets, player_indices) = layout["block"][
        0
    ].as_py(), _deserialize_columns(layout, "routes", 2)
    row_indices = pc.index_in(
        layout["players"][0].values, rated["player"].combine_chunks()
    )
    strengths = rated["strength"].take(row_indices).to_numpy()
    target_blocks, offsets = np.unique(targets, return_index=True)
    return pa.table(
        {
            "block": pa.array([block_id, *target_blocks.tolist()], pa.int32()),
            "sender": pa.array([_OWN] + [block_id] * len(target_blocks), pa.int32()),
            "strengths": [
                chunk.tobytes()
                for chunk in (
                    strengths,
                    *np.split(strengths[player_indices], offsets[1:]),
                )
            ],
        }
    )


def _sum_residuals(layout: pa.Table, messages: pa.Table) -> pa.Table:
    player_indices, opponent_indices, wins, losses = _deserialize_columns(
        layout, "scores", 4
    )
    strengths, *received = messages.sort_by("sender")["strengths"].to_pylist()
    own = np.frombuffer(strengths)[player_indices]
    opposing = np.frombuffer(b"".join(received))[opponent_indices]
    won, lost = (
        np.bincount(player_indices, weight / (own + opposing))
        for weight in (wins * opposing, losses * own)
    )
    return pa.table({"player": layout["players"][0].values, "won": won, "lost": lost})


@contextmanager
def pair_blocks(
    pairs: DataFrame, n_pairs: int, players: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache the scores ``(player_a, player_b, wins_a, wins_b)`` of the players ``(player, n_opponents)`` in blocks.

    Yields a function that maps all players' ``(player, n_opponents, strength)`` rows to residuals
    ``(player, won, lost)``. ``won`` sums the predicted loss probability over the player's wins, and ``lost`` sums the
    predicted win probability over their losses. To limit skew, a player with too many opponents for one block is
    salted across several.
    """
    n_sides = 2 * n_pairs
    n_cores = pairs.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(
        max(n_sides / _BLOCK_SIDES, min(n_cores, n_sides / _MIN_BLOCK_SIDES), 1)
    )
    n_salts = least(ceil(col("n_opponents") * 4 / _BLOCK_SIDES), lit(n_blocks))

    def assign_block(player_col: str, salt: Column) -> Column:
        return ((pmod(xxhash64(player_col), lit(n_blocks)) + salt) % n_blocks).cast(
            "int"
        )

    # Small enough to broadcast: there are fewer than 4 * n_blocks skewed players.
    skewed = players.filter(n_salts > 1).select("player", n_salts)
    for own, other in ("ab", "ba"):
        pairs = pairs.join(
            broadcast(skewed.toDF(f"player_{own}", f"n_shares_{own}")),
            f"player_{own}",
            "left",
        )
        salt = zeroifnull(pmod(F.hash(f"player_{other}"), f"n_shares_{own}"))
        pairs = pairs.withColumn(f"block_{own}", assign_block(f"player_{own}", salt))
    sides = pairs.selectExpr(
        "stack(2, block_a, block_b, player_a, player_b, wins_a, wins_b, block_b, block_a, player_b, player_a,"
        " wins_b, wins_a) AS (block, other_block, player, opponent, wins, losses)"
    )

    with cached(
        sides.groupBy("block")
        .applyInArrow(_build_block_layout, _LAYOUT)
        .repartition(n_blocks, "block")
    ) as layout:
        # Spark only knows the partitioning of a cached table once it is materialized.
        layout.count()

        def compute_residuals(rated: DataFrame) -> DataFrame:
            salted = rated.withColumn("share", explode(sequence(lit(0), n_salts - 1)))
            stage_df = salted.select(
                assign_block("player", col("share")).alias("block"),
                "player",
                "strength",
            )
            for layout_col, stage_fn, schema in (
                (
                    "routes",
                    _build_strength_messages,
                    "block int, sender int, strengths binary",
                ),
                ("scores", _sum_residuals, "player string, won double, lost double"),
            ):
                grouped_input = stage_df.repartition(n_blocks, "block").groupBy("block")
                grouped_layout = layout.select("block", "players", layout_col).groupBy(
                    "block"
                )
                stage_df = grouped_layout.cogroup(grouped_input).applyInArrow(
                    stage_fn, schema
                )
            return stage_df.groupBy("player").agg(
                F.sum("won").alias("won"), F.sum("lost").alias("lost")
            )

        yield compute_residuals
