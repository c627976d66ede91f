"""Game length and winner statistics over the games table."""

from pyspark.sql import DataFrame, SparkSession

from tengen.models import mixture
from tengen.operators import distributions, sampling, statistics
from tengen.plans import sql_parts as sql
from tengen.sources.tables import read_games


def length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the game count and the maximum, mean and minimum game length per dataset."""
    return statistics.length_stats(read_games(spark, data_dir))


LENGTH_STATS_SQL = f"SELECT dataset, label AS stat, value FROM {sql.baseline_sql(sql.MEASURED)} WHERE kind = 'length'"


def winner_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each observed outcome per dataset."""
    return statistics.winner_shares(read_games(spark, data_dir))


WINNER_SHARES_SQL = f"""
SELECT *, (sum(n_games) OVER (PARTITION BY dataset))::BIGINT AS total_games, (n_games / total_games)::FLOAT AS share
FROM (SELECT dataset, outcome AS winner, count(*) AS n_games FROM {sql.MEASURED} GROUP BY ALL)"""


def period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length statistics and win shares for each dataset by day, week and month."""
    return statistics.period_stats(read_games(spark, data_dir))


PERIOD_STATS_SQL = f"""
SELECT dataset, grain, date_trunc(grain, event_time)::DATE AS period_start, count(*) AS n_games, {sql.EXTREMES},
       {sql.MEAN} AS length_mean, {sql.SHARES}
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {sql.TIMED}) GROUP BY ALL"""


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a game length histogram per dataset, with outcome counts for each ten-move bucket."""
    return distributions.length_histogram(read_games(spark, data_dir))


LENGTH_HISTOGRAM_SQL = f"""
SELECT *, sum(n_games) OVER (w ORDER BY bucket_start) / sum(n_games) OVER w AS cumulative_share
FROM (SELECT dataset, floor(game_length / 10)::BIGINT * 10 AS bucket_start, count(*) AS n_games, {sql.OUTCOME_COUNTS}
      FROM {sql.MEASURED} GROUP BY ALL)
WINDOW w AS (PARTITION BY dataset)"""


def length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact game length percentiles per dataset, giving a median and spread that are robust to outliers."""
    return distributions.length_percentiles(read_games(spark, data_dir))


LENGTH_PERCENTILES_SQL = f"""
SELECT dataset, "percent", len(lengths) AS n_games, lengths[(len(lengths) * "percent" + 99) // 100] AS game_length
FROM (SELECT dataset, unnest([1, 5, 25, 50, 75, 95, 99]) AS "percent", list(game_length ORDER BY game_length) AS lengths
      FROM {sql.MEASURED} GROUP BY dataset)"""


def extreme_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest and ten shortest games per dataset and day."""
    return distributions.extreme_games(read_games(spark, data_dir))


EXTREME_GAMES_SQL = f"""
SELECT dataset, event_time::DATE AS day, side,
       (row_number() OVER (PARTITION BY dataset, day, side
                           ORDER BY if(side = 'longest', -1, 1) * game_length::BIGINT, file_name))::INT AS position,
       file_name, game_length
FROM (SELECT *, unnest(['longest', 'shortest']) AS side FROM {sql.LATEST})
WHERE dataset IS NOT NULL AND game_length IS NOT NULL AND event_time IS NOT NULL
QUALIFY position <= 10"""


def dataset_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare game length and outcome distributions for each pair of datasets, e.g. amateur and professional."""
    return distributions.dataset_contrast(read_games(spark, data_dir))


DATASET_CONTRAST_SQL = f"""
WITH totals AS (SELECT dataset, {sql.TOTALS} FROM {sql.MEASURED} GROUP BY ALL),
counts AS (SELECT dataset, game_length, count(*) AS n FROM {sql.MEASURED} GROUP BY ALL),
curves AS (SELECT dataset, step, sum(if(game_length <= step, n, 0)) / sum(n) AS up_to
           FROM counts, (SELECT DISTINCT game_length AS step FROM counts) GROUP BY ALL)
SELECT a.dataset AS dataset_a, b.dataset AS dataset_b, a.n_games AS n_a, b.n_games AS n_b,
       a.length_sum / n_a - b.length_sum / n_b AS mean_diff,
       (SELECT max(abs(x.up_to - y.up_to)) FROM curves x JOIN curves y USING (step)
        WHERE x.dataset = a.dataset AND y.dataset = b.dataset) AS length_distance,
       (abs(a.n_black / n_a - b.n_black / n_b) + abs(a.n_white / n_a - b.n_white / n_b)
        + abs(a.n_none / n_a - b.n_none / n_b)) / 2 AS winner_distance
FROM totals a JOIN totals b ON a.dataset < b.dataset"""


def win_shares_by_handicap_komi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win shares by handicap and komi to show which settings give both colours even chances."""
    return statistics.shares_by_handicap_and_komi(read_games(spark, data_dir))


WIN_SHARES_BY_HANDICAP_KOMI_SQL = f"""
SELECT dataset, handicap, komi, count(*) AS n_games, {sql.MEAN} AS length_mean, {sql.SHARES}
FROM {sql.MEASURED} WHERE handicap IS NOT NULL AND isfinite(komi) GROUP BY ALL"""


def win_shares_by_rank_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win shares and mean game length by rank gap for games without a handicap."""
    return statistics.shares_by_rank_gap(read_games(spark, data_dir))


WIN_SHARES_BY_RANK_GAP_SQL = rf"""
WITH levels AS (
    SELECT written, try_cast(regexp_extract(written, '\d+') AS INT) AS n,
           CASE WHEN written ILIKE '%k%' THEN 1 - n WHEN written ILIKE '%d%' THEN n ELSE 9 + n END AS level
    FROM (SELECT black_rank AS written FROM games UNION SELECT white_rank FROM games)
    WHERE regexp_full_match(written, '\d\d?[kdpKDP]\??'))
SELECT dataset, b.level - w.level AS rank_gap, count(*) AS n_games, {sql.MEAN} AS length_mean, {sql.SHARES}
FROM {sql.MEASURED} JOIN levels b ON b.written = black_rank JOIN levels w ON w.written = white_rank
WHERE handicap = 0 GROUP BY ALL"""


def estimate_stats_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dataset's mean length and win shares from a 1% random sample, with the sampling error."""
    return sampling.estimate_stats(read_games(spark, data_dir))


def length_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture model to each dataset's game lengths to separate early resignations from full-length games."""
    return mixture.fit_length_mixture(read_games(spark, data_dir))
