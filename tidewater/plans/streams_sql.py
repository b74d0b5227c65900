"""DuckDB SQL for the stream jobs whose final result equals a batch aggregate of the staged table."""

# Daily rollup with row counts, as the streaming rollup must end up.
DAILY_ROLLUP_STREAMING_SQL = """
SELECT substring(timestamp_origen, 1, 10) AS fecha, tipo, sum(valor) AS valor_total,
       avg(porcentaje) AS porcentaje_promedio, count(*) AS readings
FROM demand_readings GROUP BY 1, 2
"""

# Per-year statistics of the games raw zone.
GAMES_BY_YEAR_STREAMING_SQL = """
SELECT release_year, count(*) AS total_games, avg(price) AS avg_price,
       CAST(sum(recommendations) AS BIGINT) AS total_recommendations, avg(recommendations) AS avg_recommendations
FROM raw_games GROUP BY 1
"""

# Per-token statistics of the games raw zone (the empty token kept as '').
GAMES_BY_GENRE_STREAMING_SQL = """
SELECT genre, count(*) AS total_games, avg(price) AS avg_price,
       CAST(sum(recommendations) AS BIGINT) AS total_recommendations, avg(recommendations) AS avg_recommendations
FROM (SELECT unnest(string_split(genres, ';')) AS genre, price, recommendations FROM raw_games WHERE genres IS NOT NULL)
GROUP BY 1
"""

# Distinct delivery records by id.
ENERGY_STREAM_DEDUP_SQL = """
SELECT DISTINCT record_id, partition_key, data, arrival_ts FROM energy_envelopes
"""
GAMES_STREAM_DEDUP_SQL = """
SELECT DISTINCT record_id, partition_key, data, arrival_ts FROM game_envelopes
"""

# Every delivered record, redeliveries included.
BUFFERED_DELIVERY_SQL = """
SELECT record_id, partition_key, data, arrival_ts FROM energy_envelopes
"""

# Hourly totals per series by UTC hour of the parsed instant (well-formed source times only).
HOURLY_STREAM_WINDOWS_SQL = r"""
SELECT date_trunc('hour', try_strptime(substr(timestamp_origen, 1, 23), '%Y-%m-%dT%H:%M:%S.%g')
       - (CASE WHEN substr(timestamp_origen, 24, 1) = '-' THEN -1 ELSE 1 END)
         * (CAST(substr(timestamp_origen, 25, 2) AS INTEGER) * 60 + CAST(substr(timestamp_origen, 28, 2) AS INTEGER))
         * INTERVAL 1 MINUTE) AS window_start,
       tipo, sum(valor) AS valor_total, count(*) AS readings
FROM demand_readings
WHERE regexp_full_match(timestamp_origen, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{2}:\d{2}')
GROUP BY 1, 2
"""
