"""Player ratings from who beat whom.

Games are first reduced to a score for each pair of players. A pass then looks up both players' ratings for every
pair, sums by player and saves the new ratings, so neither games nor ratings ever leave the cluster.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lead,
    lit,
    sort_array,
    sqrt,
    zeroifnull,
)

from tengen.functions.clock import utc_date
from tengen.models.pair_blocks import pair_blocks
from tengen.operators.joins import Lookup
from tengen.operators.players import decided_contests, pair_wins, with_pair
from tengen.sources.scratch import (
    MaterializedTable,
    FilteredTables,
    read_union,
    release,
    save,
)

# Every player is given this many wins, and as many losses, against an opponent of strength 1.
_IMAGINARY_WINS = 2

# The part of the full update that a pass takes, and the part of its last move that it repeats.
_DAMPING = 0.85
_MOMENTUM = 0.3

# Elo: the first rating, the lead that gives odds of ten to one, the weight of a game, and the games in a full day.
START_RATING = 1500.0
RATING_SCALE = 400
GAME_WEIGHT = 32
FULL_DAY_GAMES = 10

_DAYS_PER_SNAPSHOT = 10


def _aggregate_pair_scores(games: DataFrame, *keys: Column) -> DataFrame:
    return with_pair(games).groupBy("player_a", "player_b", *keys).agg(*pair_wins())


def _join_player_ratings(
    lookup: Lookup, pairs: DataFrame, ratings: FilteredTables, column: str
) -> DataFrame:
    """Each pair's score from both players' view: ``(player, wins, losses)`` and the ``own`` and ``opposing`` rating."""
    rated = lookup.fetch(pairs, "player_a", ratings, "player", rating_a=column)
    rated = lookup.fetch(rated, "player_b", ratings, "player", rating_b=column)
    return rated.selectExpr(
        "stack(2, player_a, wins_a, wins_b, rating_a, rating_b, player_b, wins_b, wins_a, rating_b, rating_a)"
        " AS (player, wins, losses, own, opposing)",
    )


def strengths(
    deliveries: DataFrame, tolerance: float = 0.0199, max_passes: int = 1000
) -> DataFrame:
    """Bradley-Terry strengths: a player of strength ``s`` beats one of strength ``t`` with chance ``s / (s + t)``.

    Passes continue until every player's expected wins are within ``tolerance`` of their real and imaginary wins.
    The update is that of Newman ("Efficient computation of rankings from pairwise comparisons", 2023). All players
    move at once, so it is damped. Plain half steps always converge, and take over if the quicker ones stop helping.
    """
    pairs = save(
        _aggregate_pair_scores(decided_contests(deliveries)),
        "pairs",
        n_pairs=count("*"),
    )
    sides = "stack(2, player_a, wins_a, wins_b, player_b, wins_b, wins_a) AS (player, wins, losses)"
    wins, losses = F.sum("wins"), F.sum("losses")
    counts = (
        count("*").alias("n_opponents"),
        (wins + losses).alias("n_games"),
        wins.alias("n_wins"),
    )
    odds = (wins + _IMAGINARY_WINS) / (losses + _IMAGINARY_WINS)
    first = (
        pairs.rows.selectExpr(sides)
        .groupBy("player")
        .agg(*counts, odds.alias("strength"), odds.alias("proposed"))
    )
    start = players = save(first, "strengths")

    strength = col("proposed")
    strength_before = col("strength")
    # A strength fits when the surprise in a player's wins balances the surprise in their losses.
    surprise_won = col("won") + _IMAGINARY_WINS / (strength + 1)
    surprise_lost = col("lost") + _IMAGINARY_WINS * strength / (strength + 1)
    misfit = F.abs(surprise_won - surprise_lost) / (col("n_wins") + _IMAGINARY_WINS)
    figures = [
        "player",
        "n_opponents",
        "n_games",
        "n_wins",
        strength.alias("strength"),
        misfit.alias("misfit"),
    ]
    quick_step = (surprise_won / surprise_lost) ** _DAMPING * (
        strength / strength_before
    ) ** _MOMENTUM
    half_step = sqrt(surprise_won / surprise_lost)

    step, misfits = quick_step, []
    with pair_blocks(pairs.rows, pairs.measured["n_pairs"], start.rows) as surprises:
        for _ in range(max_passes):
            evidence = players.rows.join(
                surprises(players.rows.withColumn("strength", strength)), "player"
            )
            fitted = evidence.select(*figures, (strength * step).alias("proposed"))
            earlier, players = players, save(
                fitted, "strengths", misfit=zeroifnull(F.max("misfit"))
            )
            # Lost blocks are built again from the pairs and the first table, so those stay to the end.
            if earlier is not start:
                earlier.release()
            misfits.append(players.measured["misfit"])
            if misfits[-1] <= tolerance:
                release(pairs, start)
                return players.rows.select("player", "n_games", "n_wins", "strength")
            if len(misfits) > 2 and misfits[-1] >= misfits[-3]:
                step = half_step
    raise RuntimeError(
        f"Strengths are still off by {misfits[-1]:.1%} after {max_passes} passes"
    )


def _build_player_schedule(pairs: DataFrame) -> MaterializedTable:
    """Rows ``(player, day, next_day)`` for the days on which each player plays."""
    played = pairs.select(
        explode(array("player_a", "player_b")).alias("player"), "day"
    ).distinct()
    next_day = lead("day").over(Window.partitionBy("player").orderBy("day"))
    return save(played.withColumn("next_day", next_day), "schedule", partition_by="day")


def compute_daily_ratings(deliveries: DataFrame) -> DataFrame:
    """Each player's Elo rating after every UTC day on which they played.

    A day's games are all judged by the ratings at its start, so they are scored in parallel and only the days run
    in turn. More than ``FULL_DAY_GAMES`` games move a rating no further than that many would.

    A day writes only its own players' ratings, each with the day on which it is next needed. They are looked up in
    a periodic snapshot of the ratings still to be needed, and in the days since.
    """
    games = decided_contests(deliveries, "event_time").filter(
        col("event_time").isNotNull()
    )
    scores = _aggregate_pair_scores(games, utc_date("event_time").alias("day"))
    pairs = save(
        scores, "daily-pairs", partition_by="day", days=sort_array(collect_set("day"))
    )
    lookup = Lookup(pairs.rows, "player_a", "player_b")

    deficit = coalesce("opposing", lit(START_RATING)) - coalesce(
        "own", lit(START_RATING)
    )
    chance = 1 / (1 + F.pow(lit(10.0), deficit / RATING_SCALE))
    played = col("wins") + col("losses")
    surprise = zeroifnull(F.sum(col("wins") - played * chance))
    move = (
        GAME_WEIGHT
        * surprise
        * FULL_DAY_GAMES
        / greatest(F.sum(played), lit(FULL_DAY_GAMES))
    )
    figures = [
        F.max("day").alias("day"),
        F.sum(played).alias("n_games"),
        (coalesce(F.max("own"), lit(START_RATING)) + move).alias("rating"),
        F.max("next_day").alias("next_day"),
    ]

    schedule = _build_player_schedule(pairs.rows)
    no_ratings = schedule.rows.limit(0).selectExpr(
        "player", "day", "0L AS n_games", "0D AS rating", "next_day"
    )
    history = [save(no_ratings, "ratings")]
    snapshot, changes = [], history[:]
    for day in pairs.measured["days"]:
        if len(changes) >= _DAYS_PER_SNAPSHOT:
            waiting = FilteredTables(snapshot + changes, col("next_day") >= day).rows
            renewed = save(waiting.sortWithinPartitions("next_day"), "rating-snapshot")
            release(*snapshot)
            snapshot, changes = [renewed], []
        today = col("day") == day
        needed = FilteredTables(snapshot + changes, col("next_day") == day)
        results = _join_player_ratings(
            lookup, pairs.rows.filter(today), needed, "rating"
        )
        scheduled = results.unionByName(
            schedule.rows.filter(today), allowMissingColumns=True
        )
        history.append(save(scheduled.groupBy("player").agg(*figures), "ratings"))
        changes.append(history[-1])
    release(pairs, schedule, *snapshot)
    return read_union(history).drop("next_day")
