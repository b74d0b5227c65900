"""DuckDB SQL stating what the energy analytics jobs return, over the ``demand_readings`` table.

Each statement is an independent description of one job's result, used to test
the Spark plans. Instants are computed by arithmetic on the offset so no time
zone setting is involved.
"""

# Readings whose source time is exactly yyyy-MM-ddTHH:mm:ss.SSS plus a +hh:mm / -hh:mm offset, with the
# UTC wall-clock instant, UTC date and local hour they denote.
WELL_FORMED_READINGS = r"""
SELECT *, CAST(utc AS DATE) AS utc_day, CAST(substr(timestamp_origen, 12, 2) AS INTEGER) AS hour
FROM (
  SELECT *, try_strptime(substr(timestamp_origen, 1, 23), '%Y-%m-%dT%H:%M:%S.%g')
            - (CASE WHEN substr(timestamp_origen, 24, 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(substr(timestamp_origen, 25, 2) AS INTEGER) * 60 + CAST(substr(timestamp_origen, 28, 2) AS INTEGER))
              * INTERVAL 1 MINUTE AS utc
  FROM demand_readings
  WHERE regexp_full_match(timestamp_origen, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{2}:\d{2}')
)
"""

# Daily rollup over the distinct rows, with the number of distinct rows.
DEDUP_DAILY_ROLLUP_SQL = """
SELECT substring(timestamp_origen, 1, 10) AS fecha, tipo, sum(valor) AS valor_total,
       avg(porcentaje) AS porcentaje_promedio, count(*) AS readings
FROM (SELECT DISTINCT * FROM demand_readings)
GROUP BY 1, 2
"""

# Totals per UTC day of the parsed instant and series.
UTC_DAILY_ROLLUP_SQL = f"""
SELECT strftime(utc_day, '%Y-%m-%d') AS utc_date, tipo, sum(valor) AS valor_total,
       avg(porcentaje) AS porcentaje_promedio, count(*) AS readings
FROM ({WELL_FORMED_READINGS})
GROUP BY 1, 2
"""

# Mean reading per series and local hour.
HOURLY_PROFILE_SQL = f"""
SELECT tipo, hour, avg(valor) AS mean_valor, count(*) AS readings
FROM ({WELL_FORMED_READINGS})
GROUP BY 1, 2
"""

# Slots present, missing and repeated per area, series and UTC day.
SERIES_GAPS_SQL = f"""
SELECT area_id, tipo, strftime(utc_day, '%Y-%m-%d') AS utc_date, count(DISTINCT utc) AS present_slots,
       288 - count(DISTINCT utc) AS missing_slots, count(*) - count(DISTINCT utc) AS repeated_readings
FROM ({WELL_FORMED_READINGS})
GROUP BY 1, 2, 3
"""

# Late arrivals per local event day (lateness bound of one day).
LATE_READINGS_SQL = r"""
SELECT strftime(day, '%Y-%m-%d') AS fecha, count(*) AS readings,
       count(*) FILTER (WHERE delay > 1) AS late_readings, max(delay) AS max_delay_days,
       count(DISTINCT processing_date) AS arrival_dates
FROM (
  SELECT CAST(try_strptime(substr(timestamp_origen, 1, 10), '%Y-%m-%d') AS DATE) AS day,
         CAST(CAST(try_strptime(processing_date, '%Y-%m-%d') AS DATE)
              - CAST(try_strptime(substr(timestamp_origen, 1, 10), '%Y-%m-%d') AS DATE) AS INTEGER) AS delay,
         processing_date
  FROM demand_readings
  WHERE regexp_full_match(substr(timestamp_origen, 1, 10), '\d{4}-\d{2}-\d{2}')
)
WHERE day IS NOT NULL
GROUP BY 1
"""

# Smallest and largest reading per local day and series, and the smallest time text holding the largest.
DAILY_EXTREMES_SQL = """
SELECT fecha, tipo, min(valor) AS min_valor, max(valor) AS max_valor,
       min(timestamp_origen) FILTER (WHERE valor = mx) AS peak_at
FROM (
  SELECT substring(timestamp_origen, 1, 10) AS fecha, tipo, valor, timestamp_origen,
         max(valor) OVER (PARTITION BY substring(timestamp_origen, 1, 10), tipo) AS mx
  FROM demand_readings WHERE valor IS NOT NULL
)
GROUP BY 1, 2
"""

# The three days of each month with the largest actual-demand totals.
PEAK_DAYS_SQL = """
SELECT month, rank, fecha, valor_total FROM (
  SELECT substring(fecha, 1, 7) AS month, fecha, valor_total,
         CAST(row_number() OVER (PARTITION BY substring(fecha, 1, 7) ORDER BY valor_total DESC, fecha) AS INTEGER) AS rank
  FROM (SELECT substring(timestamp_origen, 1, 10) AS fecha, sum(valor) AS valor_total
        FROM demand_readings
        WHERE tipo = 'Real' AND timestamp_origen IS NOT NULL AND valor IS NOT NULL
        GROUP BY 1)
) WHERE rank <= 3
"""

# Seven-day moving average of the actual-demand daily totals over present days.
ROLLING_7DAY_SQL = r"""
WITH days AS (
  SELECT CAST(try_strptime(substr(timestamp_origen, 1, 10), '%Y-%m-%d') AS DATE) AS day, sum(valor) AS valor_total
  FROM demand_readings
  WHERE tipo = 'Real' AND valor IS NOT NULL
    AND regexp_full_match(substr(timestamp_origen, 1, 10), '\d{4}-\d{2}-\d{2}')
    AND try_strptime(substr(timestamp_origen, 1, 10), '%Y-%m-%d') IS NOT NULL
  GROUP BY 1
)
SELECT strftime(a.day, '%Y-%m-%d') AS fecha, a.valor_total, avg(b.valor_total) AS avg_7d,
       CAST(count(*) AS INTEGER) AS days_in_window
FROM days a JOIN days b ON b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.day, a.valor_total
"""

# Share of each generation series in its month's generation total.
MONTHLY_MIX_SHARE_SQL = """
WITH s AS (
  SELECT substring(timestamp_origen, 1, 7) AS month, tipo, sum(valor) AS valor_total
  FROM demand_readings
  WHERE tipo IS NOT NULL AND tipo NOT IN ('Real', 'Prevista', 'Programada')
    AND timestamp_origen IS NOT NULL AND valor IS NOT NULL
  GROUP BY 1, 2
)
SELECT month, tipo, valor_total, sum(valor_total) OVER (PARTITION BY month) AS month_total,
       CASE WHEN sum(valor_total) OVER (PARTITION BY month) <> 0
            THEN valor_total / sum(valor_total) OVER (PARTITION BY month) END AS share
FROM s
"""

# Daily forecast error of the forecast series against actual demand.
FORECAST_ACCURACY_SQL = """
WITH p AS (
  SELECT area_id, timestamp_origen,
         avg(valor) FILTER (WHERE tipo = 'Real') AS a, avg(valor) FILTER (WHERE tipo = 'Prevista') AS f
  FROM demand_readings
  WHERE tipo IN ('Real', 'Prevista') AND valor IS NOT NULL AND timestamp_origen IS NOT NULL
  GROUP BY 1, 2
)
SELECT substring(timestamp_origen, 1, 10) AS fecha, count(*) AS pairs, avg(abs(f - a)) AS mae,
       avg(f - a) AS bias, avg(CASE WHEN a <> 0 THEN abs(f - a) / abs(a) END) AS mape
FROM p WHERE a IS NOT NULL AND f IS NOT NULL
GROUP BY 1
"""

# Readings, source-time span and arrival span per area and series.
SERIES_INVENTORY_SQL = f"""
WITH w AS ({WELL_FORMED_READINGS})
SELECT r.area_id, r.tipo, r.readings, f.first_time, l.last_time, r.first_arrival, r.last_arrival
FROM (SELECT area_id, tipo, count(*) AS readings, min(processing_date) AS first_arrival,
             max(processing_date) AS last_arrival
      FROM demand_readings GROUP BY 1, 2) r
LEFT JOIN (SELECT area_id, tipo, arg_min(timestamp_origen, (utc, timestamp_origen)) AS first_time
           FROM w GROUP BY 1, 2) f
  ON r.area_id = f.area_id AND r.tipo IS NOT DISTINCT FROM f.tipo
LEFT JOIN (SELECT area_id, tipo, arg_min(timestamp_origen, (-epoch_us(utc), timestamp_origen)) AS last_time
           FROM w GROUP BY 1, 2) l
  ON r.area_id = l.area_id AND r.tipo IS NOT DISTINCT FROM l.tipo
"""

# Readings more than four population standard deviations from their area/series/hour mean.
ANOMALY_READINGS_SQL = f"""
WITH w AS (SELECT * FROM ({WELL_FORMED_READINGS}) WHERE valor IS NOT NULL),
n AS (SELECT area_id, tipo, hour, avg(valor) AS mean, stddev_pop(valor) AS std FROM w GROUP BY 1, 2, 3)
SELECT w.area_id, w.tipo, w.timestamp_origen, w.valor, n.mean, n.std, (w.valor - n.mean) / n.std AS z
FROM w JOIN n ON w.area_id = n.area_id AND w.tipo IS NOT DISTINCT FROM n.tipo AND w.hour = n.hour
WHERE n.std > 0 AND abs(w.valor - n.mean) > 4 * n.std
"""

# Readings counted per validation reason (first failed check wins).
READING_VALIDATION_SQL = f"""
SELECT reason, count(*) AS readings FROM (
  SELECT CASE WHEN tipo IS NULL THEN 'null_tipo'
              WHEN regexp_replace(tipo, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') <> tipo OR tipo = '' THEN 'blank_padded_tipo'
              WHEN valor IS NULL THEN 'null_valor'
              WHEN timestamp_origen IS NULL OR NOT regexp_full_match(timestamp_origen,
                   '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}[+-]\\d{{2}}:\\d{{2}}') THEN 'bad_timestamp'
              WHEN porcentaje IS NOT NULL AND (porcentaje < 0 OR porcentaje > 1) THEN 'bad_porcentaje'
              ELSE 'valid' END AS reason
  FROM demand_readings
) GROUP BY 1
"""

# Actual-demand area-days (UTC) missing more than a tenth of their 288 five-minute slots.
COMPLETENESS_ALERTS_SQL = f"""
SELECT area_id, strftime(utc_day, '%Y-%m-%d') AS utc_date, count(DISTINCT utc) AS present_slots,
       288 - count(DISTINCT utc) AS missing_slots, (288 - count(DISTINCT utc)) / 288.0 AS missing_share
FROM ({WELL_FORMED_READINGS})
WHERE tipo = 'Real'
GROUP BY 1, 2
HAVING (288 - count(DISTINCT utc)) / 288.0 > 0.1
"""
