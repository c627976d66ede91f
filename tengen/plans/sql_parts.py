"""Subqueries that the DuckDB statements beside the queries share. Times in them are plain timestamps in UTC."""

DELIVERIES = """(
    SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time,
                      make_timestamp(epoch_us(arrival_time)) AS arrival_time),
           date_trunc('hour', make_timestamp(epoch_us(event_time))) AS window_start,
           CASE WHEN winner IN ('black', 'white') THEN winner ELSE 'none' END AS outcome
    FROM games)"""

MEASURED = f"(FROM {DELIVERIES} WHERE dataset IS NOT NULL AND game_length IS NOT NULL)"

TIMED = f"(FROM {MEASURED} WHERE event_time IS NOT NULL)"

ON_TIME = f"(FROM {TIMED} WHERE arrival_time < window_start + INTERVAL 3660 SECOND)"

LATEST = f"""(
    FROM {DELIVERIES}
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrival_time DESC, delivery_id DESC) = 1)"""

MEAN = "(sum(game_length) // count(game_length))::BIGINT"

OUTCOME_COUNTS = ", ".join(
    f"count(*) FILTER (outcome = '{name}') AS n_{name}"
    for name in ("black", "white", "none")
)

SHARES = ", ".join(
    f"(count(*) FILTER (outcome = '{name}') / count(*))::FLOAT AS {name}_share"
    for name in ("black", "white", "none")
)

EXTREMES = "max(game_length) AS length_max, min(game_length) AS length_min"

TOTALS = f"count(*) AS n_games, sum(game_length)::BIGINT AS length_sum, {EXTREMES}, {OUTCOME_COUNTS}"


def stats_sql(games: str, keys: str) -> str:
    """The seven labelled figures of each group, in ``value`` or ``share`` and also in ``figure``."""
    return f"""(
    SELECT {keys}, label, if(kind = 'length', figure::BIGINT, NULL) AS value,
           if(kind = 'winner', figure::FLOAT, NULL) AS share, figure, kind
    FROM (SELECT {keys}, unnest(['count', 'max', 'min', 'mean', 'black', 'white', 'none']) AS label,
                 unnest(repeat(['length'], 4) || repeat(['winner'], 3)) AS kind,
                 unnest([n_games::DOUBLE, length_max, length_min, mean, black_share, white_share, none_share]) AS figure
          FROM (SELECT {keys}, {TOTALS}, {MEAN} AS mean, {SHARES} FROM {games} GROUP BY ALL)))"""


def baseline_sql(games: str, keys: str = "dataset") -> str:
    """``stats`` without the outcomes that never occur."""
    return f"(FROM {stats_sql(games, keys)} WHERE kind = 'length' OR share > 0)"


def forecasts_sql(games: str) -> str:
    """Each hour's ``observed_`` figures and the ``predicted_`` ones over all games up to its end."""
    shares = ", ".join(
        f"(n_{name} / n_games)::FLOAT AS observed_{name}, "
        f"(sum(n_{name}) OVER w / sum(n_games) OVER w)::FLOAT AS predicted_{name}"
        for name in ("black", "white", "none")
    )
    return f"""(
    SELECT dataset, window_start, window_start + INTERVAL 1 HOUR AS forecast_for,
           length_sum // n_games AS observed_mean,
           (sum(length_sum) OVER w // sum(n_games) OVER w)::BIGINT AS predicted_mean, {shares}
    FROM (SELECT dataset, window_start, {TOTALS} FROM {games} GROUP BY ALL)
    WINDOW w AS (PARTITION BY dataset ORDER BY window_start))"""


def player_sides_sql(games: str) -> str:
    """Each game once for each colour, with that side's ``player``, ``opponent`` and ``written_rank``."""
    return f"""(
    SELECT *, unnest(['black', 'white']) AS colour, unnest([black_player, white_player]) AS player,
           unnest([white_player, black_player]) AS opponent, unnest([black_rank, white_rank]) AS written_rank
    FROM {games})"""


PARSED_LINES = r"""(
    SELECT kind, line_no, text, fields[1] AS dataset, fields[2] AS label,
           if(kind = 'length', try_cast(fields[3] AS BIGINT), NULL) AS value,
           if(kind = 'winner', try_cast(fields[3] AS FLOAT), NULL) AS share,
           line_no = max(line_no) OVER (PARTITION BY kind, fields[1], fields[2]) AS is_last
    FROM (SELECT *, if(regexp_full_match(text, '\([^,]+,[^,]+,' || number || '\)'),
                       split(text[2:-2], ','), NULL) AS fields
          FROM (SELECT *, trim(line, ' ') AS text,
                       CASE kind WHEN 'length' THEN '[+-]?\d{1,18}'
                                 WHEN 'winner' THEN '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?' END AS number
                FROM baseline_lines)))"""

SAVED_BASELINES = f"""(
    SELECT kind, dataset, label, value, coalesce(value::DOUBLE, share::DOUBLE) AS figure
    FROM {PARSED_LINES} WHERE dataset IS NOT NULL AND is_last)"""

IS_CORPUS_GAME = """(path LIKE '%.sgf' AND (path LIKE 'KGS/%' AND contains(path, '-19-')
                                            OR path LIKE 'GoGoD/%' AND NOT contains(path, 'Non')))"""

# DuckDB spells unprintable bytes as \xHH. Here each is one character again, with '§' for a backslash.
_BYTE_TEXT = r"""regexp_replace(
    replace(replace(replace(replace(content::VARCHAR, '\x5C', '§'), '\x09', chr(9)),
                    '\x0A', chr(10)), '\x0D', chr(13)),
    '\\x..', '¤', 'g')"""

_VALUE = r"\[(?:[^\]§]|§.)*\]"

# Every record file. An unreadable one has an empty main_line; properties are (name, value) for each first value.
RECORD_FILES = rf"""(
    SELECT *, path AS file_name, if(contains(path, 'KGS'), 'KGS', 'GoGoD') AS dataset,
           make_timestamp(epoch_us(modification_time)) AS event_time, date_trunc('hour', event_time) AS window_start,
           [p FOR p IN properties IF p.name IN ('B', 'W')] AS moves, len(moves)::INT AS game_length,
           [p.value FOR p IN properties IF p.name = 'RE'][1] AS result,
           CASE lower(result[1]) WHEN 'b' THEN 'black' WHEN 'w' THEN 'white' ELSE 'none' END AS winner,
           winner AS outcome
    FROM (SELECT *, [{{'name': regexp_extract(t, '^[A-Za-z]*'),
                      'value': regexp_replace(regexp_extract(t, '(?s){_VALUE}')[2:-2], '(?s)§(.)', '\1', 'g')}}
                     FOR t IN regexp_extract_all(main_line, '(?s)[A-Za-z]*[ \t\r\n]*{_VALUE}')] AS properties
          FROM (SELECT *, regexp_extract(from_start, '(?s)^(?:[^\[)]|{_VALUE})*\)') AS main_line
                FROM (SELECT *, coalesce(regexp_extract({_BYTE_TEXT}, '(?s)\([ \t\r\n]*;.*'), '') AS from_start
                      FROM sgf_files WHERE path LIKE '%.sgf'))))"""

RECORDS = f"(FROM {RECORD_FILES} WHERE main_line <> '')"

CORPUS_GAMES = f"(FROM {RECORDS} WHERE {IS_CORPUS_GAME})"
