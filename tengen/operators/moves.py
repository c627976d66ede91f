"""Move-level analysis of game records: move extraction, validation, opening statistics and duplicate detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    concat,
    count,
    explode,
    least,
    left,
    length,
    lit,
    nullifzero,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_instr,
    regexp_like,
    sequence,
    substring,
    transform,
    when,
)

from tengen.functions import board, sgf
from tengen.functions.totals import OWN_TOTALS, game_totals
from tengen.operators.joins import Lookup
from tengen.operators.parsing import readable_records
from tengen.sources.scratch import save


def move_table(files: DataFrame) -> DataFrame:
    """Return one ``(path, move_no, colour, kind, x, y)`` row per move in each record's main line."""
    move, x, y = col("move"), col("x"), col("y")
    is_stone = (
        (octet_length(move) == 3)
        & x.between(1, board.FULL_SIZE)
        & y.between(1, board.FULL_SIZE)
    )
    return (
        readable_records(files)
        .select("path", posexplode(sgf.moves(col("main_line"))).alias("index", "move"))
        .withColumns({"x": board.column_number(move), "y": board.row_number(move)})
        .select(
            "path",
            (col("index") + 1).alias("move_no"),
            board.colour(move).alias("colour"),
            when(is_stone, "stone")
            .when(board.is_pass(move), "pass")
            .otherwise("invalid")
            .alias("kind"),
            when(is_stone, x).alias("x"),
            when(is_stone, y).alias("y"),
        )
    )


def audit_moves(files: DataFrame) -> DataFrame:
    """Return records with off-board or out-of-turn moves, with a count of each and the first invalid move number."""
    main_line = col("main_line")
    moves = col("moves")
    sep = sgf.SEPARATOR
    declared_size = regexp_extract(
        sgf.header(main_line, "SZ"), r"\A(?:0?[1-9]|1[0-9])\z", 0
    ).try_cast("int")
    max_coordinate = substring(
        lit(board.LINES), coalesce(declared_size, lit(board.FULL_SIZE)), 1
    )
    # Both patterns consume only a separator: the one before an off-board move, or before an out-of-turn move's predecessor.
    off_board_pattern = concat(
        lit(f"{sep}(?=[BW](?!(?:[a-"), max_coordinate, lit(f"]{{2}}|tt|){sep}))")
    )
    out_of_turn_pattern = lit(rf"{sep}(?=([BW])[^{sep}]*{sep}\1)")

    def find_first_match(pattern: Column) -> Column:
        return nullifzero(
            sgf.count_occurrences(left(moves, regexp_instr(moves, pattern)), sep)
        )

    return (
        readable_records(files)
        .withColumn("moves", sgf.move_text(main_line))
        .filter(
            regexp_like(moves, concat(off_board_pattern, lit("|"), out_of_turn_pattern))
        )
        .select(
            "path",
            "game_length",
            regexp_count(moves, off_board_pattern).alias("n_off_board"),
            regexp_count(moves, out_of_turn_pattern).alias("n_out_of_turn"),
            least(
                find_first_match(off_board_pattern),
                find_first_match(out_of_turn_pattern) + 1,
            ).alias("first_bad_move"),
        )
    )


def _alternating_stones(moves: Column) -> Column:
    """Return the longest prefix of moves that are stone placements in alternating colours, starting with black."""
    is_valid = transform(
        moves,
        lambda move, index: board.is_stone(move)
        & (move.startswith("B") == (index % 2 == 0)),
    )
    return F.slice(
        moves, 1, (array_position(array_append(is_valid, False), False) - 1).cast("int")
    )


def opening_tree(
    files: DataFrame, max_depth: int = 10, min_games: int = 5
) -> DataFrame:
    """Compute game count, wins and mean length for each opening found in at least ``min_games`` even, full-board games.

    Rotations and reflections of an opening are normalized to the lexicographically smallest orientation.
    """
    main_line = col("main_line")
    is_full_board = coalesce(
        sgf.header(main_line, "SZ") == str(board.FULL_SIZE), lit(True)
    )
    has_no_setup_stones = (
        sgf.header(main_line, "AB").isNull() & sgf.header(main_line, "AW").isNull()
    )
    even_games = readable_records(files).filter(is_full_board & has_no_setup_stones)
    points = col("points")
    return (
        even_games.select(
            "game_length",
            "winner",
            sgf.first_moves(main_line, max_depth).alias("moves"),
        )
        .withColumn(
            "letters", board.with_mirror_images(_alternating_stones(col("moves")))
        )
        .withColumn("points", board.smallest_orientation(col("letters")))
        .withColumn(
            "depth", explode(sequence(lit(0), (length(points) / 2).cast("int")))
        )
        .filter(col("depth") > 0)
        .groupBy(left(points, 2 * col("depth")).alias("opening"), "depth")
        .agg(*game_totals())
        .filter(col("n_games") >= min_games)
        .select(
            "opening",
            "depth",
            "n_games",
            "n_black",
            "n_white",
            OWN_TOTALS.mean().alias("length_mean"),
        )
    )


def find_duplicate_games(files: DataFrame, min_moves: int = 20) -> DataFrame:
    """Find duplicate game records, ignoring rotation and reflection, and add statistics for each duplicate group.

    Games are grouped by fingerprint to avoid pairwise comparison. Short games are excluded, as they match by chance.
    """
    moves = col("moves")
    n_moves = sgf.count_occurrences(moves, sgf.SEPARATOR) - 1
    fingerprinted = (
        readable_records(files)
        .withColumn("moves", sgf.move_text(col("main_line")))
        .select(
            "path",
            "winner",
            when(n_moves >= min_moves, board.game_fingerprint(moves)).alias("game"),
        )
    )
    records = save(fingerprinted, "fingerprints").rows.filter(col("game").isNotNull())
    groups = records.groupBy("game").agg(
        F.min("path").alias("first_path"),
        count("*").alias("n_copies"),
        (F.min("winner") == F.max("winner")).alias("winners_agree"),
    )
    duplicate_groups = save(groups.filter(col("n_copies") > 1), "repeated-games")
    lookup_cols = {name: name for name in ("first_path", "n_copies", "winners_agree")}
    joined = Lookup(records, "game").fetch(
        records, "game", duplicate_groups, "game", **lookup_cols
    )
    return joined.filter(col("n_copies").isNotNull()).select("path", *lookup_cols)
