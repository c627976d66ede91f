"""Deterministic hash-based sampling.

Names are ordered by the MD5 hash of the seed and the name. Sample membership is therefore independent of listing
order and partitioning, and a smaller fraction yields a subset of a larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    floor,
    least,
    lit,
    md5,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    stddev_samp,
    substring,
    try_divide,
    when,
    xxhash64,
)

from tengen.functions import paths
from tengen.functions.totals import COLOURS
from tengen.operators.statistics import measured
from tengen.sources.scratch import save

# Default sampling fraction, and default seeds for the offline and live jobs.
DEFAULT_FRACTION = 0.01
OFFLINE_SEED = 42
LIVE_SEED = 69

_BUCKET_DIGITS = 4
_COPIES_PER_ROW = 4096


def check_fraction(fraction: float) -> None:
    """Raise ``ValueError`` unless ``fraction`` is in the range (0, 1]."""
    if not 0 < fraction <= 1:
        raise ValueError(
            f"The fraction must be above 0 and at most 1, but is {fraction}"
        )


def _sample_key(name: str, seed: int) -> Column:
    return md5(concat(lit(f"{seed}:"), name))


def _bucket(name: str, seed: int) -> Column:
    return substring(_sample_key(name, seed), 1, _BUCKET_DIGITS).alias("bucket")


def _select_sample_buckets(
    names: DataFrame, fractions: Sequence[float], seed: int
) -> DataFrame:
    """Return the hash buckets that overlap each group's samples, given distinct ``(group, name)`` rows.

    For each ``fraction``, a group of ``n`` names has a ``quota`` of ``floor(fraction * n)``. Counting names by
    hash prefix gives each bucket's offset (``n_before``), which avoids sorting an entire group.
    """
    group_col, name_col = names.columns
    group_window = Window.partitionBy(group_col)
    return (
        names.groupBy(group_col, _bucket(name_col, seed))
        .count()
        .withColumn(
            "n_before",
            F.sum("count").over(group_window.orderBy("bucket")) - col("count"),
        )
        .withColumn("n_names", F.sum("count").over(group_window))
        .withColumn("fraction", explode(lit(sorted(set(map(float, fractions))))))
        .withColumn("quota", floor(col("n_names") * col("fraction")))
        .filter(col("n_before") < col("quota"))
    )


def _select_sample_names(names: DataFrame, buckets: DataFrame, seed: int) -> DataFrame:
    """Return the names in ``buckets`` that rank within their group's quota, with their ``sample_rank``."""
    group_col, name_col = names.columns
    bucket_window = Window.partitionBy("bucket", group_col, "fraction").orderBy(
        _sample_key(name_col, seed), name_col
    )
    return (
        names.select("*", _bucket(name_col, seed))
        .join(buckets, ["bucket", group_col])
        .distinct()
        .withColumn("sample_rank", col("n_before") + row_number().over(bucket_window))
        .filter(col("sample_rank") <= col("quota"))
        .select("fraction", group_col, name_col, "sample_rank")
    )


def sample_games(
    games: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = OFFLINE_SEED
) -> DataFrame:
    """Return an exact-size sample of distinct file names, stratified by dataset."""
    check_fraction(fraction)
    names = games.filter(
        col("dataset").isNotNull() & col("file_name").isNotNull()
    ).select("dataset", "file_name")
    buckets = save(
        _select_sample_buckets(names.distinct(), [fraction], seed), "buckets"
    )
    return _select_sample_names(names, buckets.rows, seed).drop("fraction")


def corpus_samples(
    files: DataFrame, fractions: Sequence[float], seed: int
) -> dict[float, Column]:
    """Map each fraction to a predicate on ``path`` that selects an exact-size sample of each corpus's game files.

    Only paths in each sample's last bucket are ranked, for all fractions at once. The last sampled key becomes the
    cutoff for a simple filter, so file contents are never shuffled and unsampled files are never parsed.
    """
    for fraction in fractions:
        check_fraction(fraction)
    path = col("path")
    is_game = paths.is_corpus_game(path)
    sort_key = concat(_sample_key("path", seed), path)
    cutoffs = {}
    if partial_fractions := [fraction for fraction in fractions if fraction < 1]:
        names = files.filter(is_game).select(paths.corpus(path).alias("corpus"), "path")
        last_buckets = _select_sample_buckets(names, partial_fractions, seed).filter(
            col("n_before") + col("count") >= col("quota")
        )
        # Safe to broadcast: there is only one last bucket per fraction for each of the two corpora.
        max_keys = (
            _select_sample_names(names, broadcast(last_buckets), seed)
            .groupBy("fraction", "corpus")
            .agg(F.max(sort_key))
        )
        cutoffs = {
            (fraction, corpus): cutoff
            for fraction, corpus, cutoff in max_keys.collect()
        }

    def is_within_cutoff(fraction: float) -> Column:
        corpus_cutoffs = (
            when(paths.corpus(path) == name, cutoffs.get((fraction, name), ""))
            for name in paths.CORPORA
        )
        return sort_key <= coalesce(*corpus_cutoffs)

    return {
        fraction: is_game & is_within_cutoff(fraction) if fraction < 1 else is_game
        for fraction in fractions
    }


def sample_corpus_files(files: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return an exact-size sample of game files, stratified by corpus."""
    return files.filter(corpus_samples(files, [fraction], seed)[fraction])


def thin(
    games: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = LIVE_SEED
) -> DataFrame:
    """Sample about ``fraction`` of the games, each with all its deliveries. Needs no count, so it works on streams."""
    check_fraction(fraction)
    hash_value = conv(substring(_sample_key("file_name", seed), 1, 8), 16, 10).cast(
        "long"
    )
    return games.filter(hash_value < fraction * 2.0**32)


def _number_duplicates(deliveries: DataFrame) -> DataFrame:
    """Add ``copy_no`` to distinguish identical rows. Large duplicate groups are spread across tasks to avoid skew."""
    counts = deliveries.groupBy(*deliveries.columns).count()
    n_copies = col("count")
    overflow_starts = sequence(lit(1 + _COPIES_PER_ROW), n_copies, lit(_COPIES_PER_ROW))
    overflow = counts.filter(n_copies > _COPIES_PER_ROW).withColumn(
        "first", explode(overflow_starts)
    )
    copy_numbers = sequence(
        "first", least(n_copies, col("first") + _COPIES_PER_ROW - 1)
    )
    chunks = counts.withColumn("first", lit(1).cast("long")).union(
        overflow.repartition("delivery_id", "first")
    )
    return chunks.select(*deliveries.columns, explode(copy_numbers).alias("copy_no"))


def estimate_stats(
    deliveries: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = OFFLINE_SEED
) -> DataFrame:
    """Estimate each dataset's mean length, its standard error and the win shares from a random sample of rows.

    Rows are sampled by a hash of the delivery ID, so the sample is independent of storage layout and partitioning.
    The standard error assumes independent draws, so each duplicate of a delivery is sampled separately.
    """
    check_fraction(fraction)
    is_sampled = col("drawn")
    length = when(is_sampled, col("game_length"))
    win_flags = {
        colour: when(is_sampled, col("winner").eqNullSafe(colour).cast("int"))
        for colour in COLOURS
    }
    uniform_hash = (
        shiftrightunsigned(xxhash64(lit(seed), "delivery_id", "copy_no"), 11) / 2.0**53
    )
    return (
        _number_duplicates(
            measured(deliveries).select(
                "delivery_id", "dataset", "game_length", "winner"
            )
        )
        .withColumn("drawn", uniform_hash < fraction)
        .groupBy("dataset")
        .agg(
            count("*").alias("n_games"),
            count(length).alias("n_sampled"),
            avg(length).alias("length_mean"),
            try_divide(stddev_samp(length), sqrt(count(length))).alias("length_stderr"),
            *(
                avg(win_flag).alias(f"{colour}_share")
                for colour, win_flag in win_flags.items()
            ),
        )
    )
