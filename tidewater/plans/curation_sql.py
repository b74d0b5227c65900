"""DuckDB statements of what the curation, replay and refresh jobs return."""

# A source time with milliseconds and an offset, and the instant it names in epoch milliseconds.
_TIMED = r"""
timed AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp_origen, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{2}:\d{2}')
    THEN epoch_ms(try_cast(replace(substr(timestamp_origen, 1, 23), 'T', ' ') AS TIMESTAMP))
         - CASE substr(timestamp_origen, 24, 1) WHEN '-' THEN -1 ELSE 1 END
         * (CAST(substr(timestamp_origen, 25, 2) AS BIGINT) * 60 + CAST(substr(timestamp_origen, 28, 2) AS BIGINT)) * 60000 END AS ms
  FROM demand_readings
)"""

# One current value per area, uniform series name and instant.
CURATED_READINGS_SQL = f"""
WITH {_TIMED}, named AS (
  SELECT *, lower(regexp_replace(nfc_normalize(tipo), '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS serie FROM timed WHERE ms IS NOT NULL
), ranked AS (
  SELECT *, count(*) OVER k AS readings, row_number() OVER (
    PARTITION BY area_id, serie, ms
    ORDER BY processing_date DESC NULLS LAST, valor DESC NULLS LAST, porcentaje DESC NULLS LAST) AS place
  FROM named WHERE serie <> '' WINDOW k AS (PARTITION BY area_id, serie, ms)
)
SELECT area_id, serie, make_timestamp(ms * 1000) AS instant, valor, porcentaje,
       strftime(make_timestamp(ms * 1000), '%Y-%m-%d') AS utc_date, readings
FROM ranked WHERE place = 1
"""

# Five-minute series with gaps of up to an hour filled on a straight line.
SERIES_GAP_FILL_SQL = f"""
WITH {_TIMED}, points AS (
  SELECT area_id, tipo, ms, avg(valor) AS valor FROM timed WHERE ms % 300000 = 0 AND isfinite(valor) GROUP BY ALL
), followed AS (
  SELECT *, lead(ms) OVER s AS next_at, lead(valor) OVER s AS next_valor FROM points
  WINDOW s AS (PARTITION BY area_id, tipo ORDER BY ms)
)
SELECT area_id, tipo, make_timestamp(ms * 1000) AS instant, valor, false AS filled FROM points
UNION ALL
SELECT area_id, tipo, make_timestamp((ms + k * 300000) * 1000), valor + (next_valor - valor) * k * 300000 / (next_at - ms), true
FROM followed, range(1, 12) AS steps(k)
WHERE next_at - ms <= 3600000 AND ms + k * 300000 < next_at
"""

# The latest fetched reading per key of the landed readings and the documents.
REFETCH_REPLAY_SQL = """
WITH series AS (
  SELECT area_id, doc_id, fetched_at, unnest(included) AS s FROM demand_docs
), fetched AS (
  SELECT area_id, doc_id, fetched_at, s.attributes.title AS tipo, unnest(s.attributes."values") AS v FROM series
), versions AS (
  SELECT area_id, tipo, timestamp_origen, valor, porcentaje, doc_id, fetched_at, true AS landed FROM fetched_readings
  UNION ALL SELECT area_id, tipo, v.datetime, v.value, v.percentage, doc_id, fetched_at, false FROM fetched
), ranked AS (
  SELECT *, bool_or(landed) OVER k AS known, bool_or(landed) OVER same AS held, row_number() OVER (
    PARTITION BY area_id, tipo, timestamp_origen
    ORDER BY fetched_at DESC NULLS LAST, doc_id DESC NULLS LAST, valor DESC NULLS LAST, porcentaje DESC NULLS LAST) AS place
  FROM versions WHERE tipo IS NOT NULL AND timestamp_origen IS NOT NULL
  WINDOW k AS (PARTITION BY area_id, tipo, timestamp_origen),
         same AS (PARTITION BY area_id, tipo, timestamp_origen, fetched_at, doc_id, valor, porcentaje)
)
SELECT area_id, tipo, timestamp_origen, valor, porcentaje, doc_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       CASE WHEN NOT known THEN 'inserted' WHEN held THEN 'kept' ELSE 'replaced' END AS change
FROM ranked WHERE place = 1
"""

# Readings of the well-formed document files, and the malformed files (every fifth document).
JSON_FILES_LOAD_SQL = """
WITH series AS (
  SELECT doc_id, area_id, unnest(included) AS s FROM demand_docs WHERE doc_id % 5 <> 0
), fetched AS (
  SELECT doc_id, area_id, s.attributes.title AS tipo, unnest(s.attributes."values") AS v FROM series
)
SELECT doc_id, NULL AS error_type, area_id, tipo, CASE WHEN isfinite(v.value) THEN v.value END AS valor,
       v.datetime AS timestamp_origen, CASE WHEN isfinite(v.percentage) THEN v.percentage END AS porcentaje
FROM fetched
UNION ALL SELECT doc_id, 'bad_json', NULL, NULL, NULL, NULL, NULL FROM demand_docs WHERE doc_id % 5 = 0
"""

# The CSV records as text; only fields after a record's last value are null.
CSV_FILES_LOAD_SQL = """
SELECT source_file,
       coalesce(appid, CASE WHEN coalesce(name, release_year, release_date, genres, categories, price, recommendations, developer, publisher) IS NOT NULL THEN '' END) AS appid,
       coalesce(name, CASE WHEN coalesce(release_year, release_date, genres, categories, price, recommendations, developer, publisher) IS NOT NULL THEN '' END) AS name,
       coalesce(release_year, CASE WHEN coalesce(release_date, genres, categories, price, recommendations, developer, publisher) IS NOT NULL THEN '' END) AS release_year,
       coalesce(release_date, CASE WHEN coalesce(genres, categories, price, recommendations, developer, publisher) IS NOT NULL THEN '' END) AS release_date,
       coalesce(genres, CASE WHEN coalesce(categories, price, recommendations, developer, publisher) IS NOT NULL THEN '' END) AS genres,
       coalesce(categories, CASE WHEN coalesce(price, recommendations, developer, publisher) IS NOT NULL THEN '' END) AS categories,
       coalesce(price, CASE WHEN coalesce(recommendations, developer, publisher) IS NOT NULL THEN '' END) AS price,
       coalesce(recommendations, CASE WHEN coalesce(developer, publisher) IS NOT NULL THEN '' END) AS recommendations,
       coalesce(developer, CASE WHEN publisher IS NOT NULL THEN '' END) AS developer,
       publisher
FROM game_rows
"""

# Landed games with the labels their figures call for.
RELABEL_BACKFILL_SQL = """
SELECT appid, name, release_date, genres, categories, price, recommendations, developer, publisher, processing_timestamp,
       CASE WHEN coalesce(price, 0) = 0 THEN 'Free' WHEN price < 10 THEN 'Budget' WHEN price < 30 THEN 'Standard'
            WHEN price < 60 THEN 'Premium' ELSE 'Deluxe' END AS price_category,
       CASE WHEN coalesce(recommendations, 0) = 0 THEN 'New' WHEN recommendations < 100 THEN 'Low'
            WHEN recommendations < 1000 THEN 'Medium' WHEN recommendations < 10000 THEN 'High' ELSE 'Very High' END AS popularity,
       release_year
FROM raw_games
"""

# CSV records and landed rows per game, with landed figures that no record has.
SOURCE_RECONCILIATION_SQL = r"""
WITH typed AS (
  SELECT appid,
    CASE WHEN coalesce(price, '') = '' THEN 0.0
         WHEN regexp_full_match(trim(price), '[+-]?((\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)([eE][+-]?\d(_?\d)*)?|(?i:nan|inf|infinity))')
         THEN try_cast(replace(trim(price), '_', '') AS DOUBLE) END AS price,
    CASE WHEN coalesce(recommendations, '') = '' THEN 0
         WHEN regexp_full_match(trim(recommendations), '[+-]?\d(_?\d)*')
         THEN try_cast(replace(trim(recommendations), '_', '') AS BIGINT) END AS recommendations
  FROM game_rows
), known AS (SELECT DISTINCT *, true AS traced FROM typed),
versions AS (
  SELECT appid, 1 AS c, 0 AS l, 0 AS u FROM typed
  UNION ALL
  SELECT appid, 0, 1, CASE WHEN traced THEN 0 ELSE 1 END
  FROM raw_games LEFT JOIN known USING (appid, price, recommendations) WHERE appid IS NOT NULL
)
SELECT appid, CAST(sum(c) AS BIGINT) AS csv_records, CAST(sum(l) AS BIGINT) AS landed_rows, CAST(sum(u) AS BIGINT) AS untraced_rows
FROM versions GROUP BY 1
"""

# What each written rollup holds.
PROCESSED_ZONE_REFRESH_SQL = """
SELECT 'energy_consumption_daily' AS output, count(*) AS source_rows,
       (SELECT count(*) FROM (SELECT DISTINCT substr(timestamp_origen, 1, 10), tipo FROM demand_readings)) AS row_count, sum(valor) AS total
FROM demand_readings
UNION ALL SELECT 'energy_consumption_monthly', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT substr(timestamp_origen, 1, 7), tipo FROM demand_readings)), sum(valor)
FROM demand_readings
UNION ALL SELECT 'games_by_year', count(*), (SELECT count(*) FROM (SELECT DISTINCT release_year FROM raw_games)), CAST(count(*) AS DOUBLE) FROM raw_games
UNION ALL SELECT 'games_by_genre', count(*), (SELECT count(*) FROM (SELECT DISTINCT unnest(string_split(genres, ';')) FROM raw_games)),
       CAST(sum(len(string_split(genres, ';'))) AS DOUBLE) FROM raw_games
"""

# Current reading per key without the documents whose id 7 divides, and what their withdrawal did to it.
DOCUMENT_WITHDRAWAL_SQL = """
WITH keyed AS (
  SELECT * FROM fetched_readings WHERE tipo IS NOT NULL AND timestamp_origen IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area_id, tipo, timestamp_origen
    ORDER BY fetched_at DESC, doc_id DESC, valor DESC NULLS LAST, porcentaje DESC NULLS LAST) AS place FROM keyed
), remaining AS (
  SELECT *, row_number() OVER (PARTITION BY area_id, tipo, timestamp_origen ORDER BY place) AS nth FROM ranked WHERE doc_id % 7 != 0
)
SELECT k.area_id, k.tipo, k.timestamp_origen, r.valor, r.porcentaje, r.doc_id, r.fetched_at,
       CASE WHEN r.doc_id IS NULL THEN 'removed' WHEN r.place = 1 THEN 'kept' ELSE 'restored' END AS change
FROM (SELECT * FROM ranked WHERE place = 1) k
LEFT JOIN (SELECT * FROM remaining WHERE nth = 1) r USING (area_id, tipo, timestamp_origen)
"""

# Daily rollup after each arrival date that changed a group.
ROLLUP_HISTORY_SQL = """
WITH r AS (SELECT substring(timestamp_origen, 1, 10) AS fecha, tipo, processing_date, valor, porcentaje FROM demand_readings),
p AS (
  SELECT fecha, tipo, processing_date, sum(valor) AS v, sum(porcentaje) AS p, count(porcentaje) AS pn, count(*) AS n
  FROM r GROUP BY 1, 2, 3
)
SELECT fecha, tipo, processing_date AS valid_from, lead(processing_date) OVER w AS valid_to, sum(v) OVER w AS valor_total,
       sum(p) OVER w / nullif(sum(pn) OVER w, 0) AS porcentaje_promedio, CAST(sum(n) OVER w AS BIGINT) AS readings
FROM p WINDOW w AS (PARTITION BY fecha, tipo ORDER BY processing_date)
"""

# Energy demanded and generated per area and UTC hour.
HOURLY_BALANCE_SQL = f"""
WITH {_TIMED}, named AS (
  SELECT DISTINCT area_id, ms, valor, lower(regexp_replace(nfc_normalize(tipo), '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS serie
  FROM timed WHERE ms IS NOT NULL AND isfinite(valor)
), power AS (
  SELECT area_id, serie, ms, avg(valor) AS mw FROM named WHERE serie NOT IN ('', 'prevista', 'programada') GROUP BY ALL
), energy AS (
  SELECT area_id, serie, to_timestamp(ms // 3600000 * 3600) AS hour, avg(mw) AS mwh FROM power GROUP BY ALL
)
SELECT area_id, hour, max(mwh) FILTER (serie = 'real') AS demand_mwh, sum(mwh) FILTER (serie != 'real') AS generation_mwh,
       count(*) FILTER (serie != 'real') AS series,
       max(mwh) FILTER (serie = 'real') - sum(mwh) FILTER (serie != 'real') AS net_import_mwh
FROM energy GROUP BY 1, 2
"""
