"""DuckDB SQL stating what the games analytics jobs return, over ``game_rows`` and ``raw_games``."""

# Leading/trailing Unicode white space, and the accepted shapes of decimal and integer text.
_TRIM = r"regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"
_DEC = r"[+-]?(?:(?:\d(?:_?\d)*(?:\.(?:\d(?:_?\d)*)?)?|\.\d(?:_?\d)*)(?:[eE][+-]?\d(?:_?\d)*)?|(?i:nan|inf|infinity))"
_INT = r"[+-]?\d(?:_?\d)*"


def _dec_ok(c: str) -> str:
    return f"({c} IS NULL OR {c} = '' OR regexp_full_match({_TRIM.format(c=c)}, '{_DEC}'))"


def _int_ok(c: str) -> str:
    t = _TRIM.format(c=c)
    return (f"({c} IS NULL OR {c} = '' OR (regexp_full_match({t}, '{_INT}') "
            f"AND TRY_CAST(replace({t}, '_', '') AS BIGINT) IS NOT NULL))")


def _dec_value(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' THEN 0.0 ELSE CAST(replace({_TRIM.format(c=c)}, '_', '') AS DOUBLE) END"


def _int_value(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' THEN 0 ELSE CAST(replace({_TRIM.format(c=c)}, '_', '') AS BIGINT) END"


_SHORT = " OR ".join(
    f"{c} IS NULL"
    for c in ("appid", "name", "release_year", "release_date", "genres", "categories", "price",
              "recommendations", "developer", "publisher")
)

# CSV records per file and first failed check.
CSV_VALIDATION_SQL = f"""
SELECT source_file, reason, count(*) AS records FROM (
  SELECT source_file,
         CASE WHEN {_SHORT} THEN 'short_record'
              WHEN NOT {_dec_ok('price')} THEN 'bad_price'
              WHEN NOT {_int_ok('recommendations')} THEN 'bad_recommendations'
              ELSE 'valid' END AS reason
  FROM game_rows
) GROUP BY 1, 2
"""

# Typed snapshot of the CSV records whose numeric text is valid.
CSV_TYPED_SNAPSHOT_SQL = f"""
SELECT source_file, line_no, appid, name,
       CASE WHEN release_year IS NULL OR release_year = '' THEN 'unknown' ELSE release_year END AS release_year,
       release_date, genres, categories, {_dec_value('price')} AS price,
       {_int_value('recommendations')} AS recommendations, developer, publisher
FROM game_rows
WHERE {_dec_ok('price')} AND {_int_ok('recommendations')}
"""

# Appids on more than one record, with distinct versions and price texts and the first record.
DUPLICATE_LISTINGS_SQL = """
SELECT appid, count(*) AS listings,
       count(DISTINCT (appid, name, release_year, release_date, genres, categories, price, recommendations,
                       developer, publisher)) AS versions,
       count(DISTINCT price) AS prices,
       arg_min(source_file, (source_file, line_no)) AS first_file,
       arg_min(line_no, (source_file, line_no)) AS first_line
FROM game_rows
GROUP BY appid
HAVING count(*) > 1
"""

# Records and distinct games per parsed release month.
RELEASE_CALENDAR_SQL = rf"""
WITH t AS (SELECT appid, {_TRIM.format(c='release_date')} AS d FROM game_rows),
p AS (
  SELECT appid,
         CASE WHEN regexp_full_match(d, '[A-Z][a-z]{{2}} \d{{1,2}}, \d{{4}}') THEN try_strptime(d, '%b %d, %Y')
              WHEN regexp_full_match(d, '\d{{1,2}} [A-Z][a-z]{{2}}, \d{{4}}') THEN try_strptime(d, '%d %b, %Y')
         END AS dt
  FROM t
)
SELECT strftime(dt, '%Y-%m') AS release_month, count(*) AS records, count(DISTINCT appid) AS games
FROM p GROUP BY 1
"""

def _price_label(x: str) -> str:
    return (f"CASE WHEN {x} = 0 THEN 'Free' WHEN {x} < 10 THEN 'Budget' WHEN {x} < 30 THEN 'Standard' "
            f"WHEN {x} < 60 THEN 'Premium' ELSE 'Deluxe' END")


def _popularity_label(x: str) -> str:
    return (f"CASE WHEN {x} = 0 THEN 'New' WHEN {x} < 100 THEN 'Low' WHEN {x} < 1000 THEN 'Medium' "
            f"WHEN {x} < 10000 THEN 'High' ELSE 'Very High' END")

# Landed games whose stored labels disagree with the labelling rules.
LABEL_AUDIT_SQL = f"""
SELECT appid, processing_timestamp, price, recommendations, price_category, popularity,
       expected_price_category, expected_popularity
FROM (SELECT *, {_price_label("p")} AS expected_price_category, {_popularity_label("r")} AS expected_popularity
      FROM (SELECT *, coalesce(price, 0.0) AS p, coalesce(recommendations, 0) AS r FROM raw_games))
WHERE price_category <> expected_price_category OR popularity <> expected_popularity
"""

# Counts and mean price with every subtotal of release year and price category.
YEAR_CATEGORY_CUBE_SQL = """
SELECT release_year, price_category, count(*) AS games, avg(price) AS avg_price
FROM raw_games GROUP BY CUBE (release_year, price_category)
"""

# Top ten developers by recommendations of their games at the latest landed figures.
TOP_DEVELOPERS_SQL = """
WITH latest AS (
  SELECT appid, arg_max(developer, processing_timestamp) AS developer,
         arg_max(recommendations, processing_timestamp) AS recommendations
  FROM raw_games WHERE appid IS NOT NULL AND developer IS NOT NULL GROUP BY appid
), dev AS (
  SELECT developer, count(*) AS games, CAST(coalesce(sum(recommendations), 0) AS BIGINT) AS recommendations
  FROM latest GROUP BY developer
)
SELECT CAST(rank AS INTEGER) AS rank, developer, games, recommendations FROM (
  SELECT *, row_number() OVER (ORDER BY recommendations DESC, developer) AS rank FROM dev
) WHERE rank <= 10
"""

# The five most recommended games per raw genre token.
TOP_IN_GENRE_SQL = """
WITH g AS (
  SELECT genre, appid, max(recommendations) AS recommendations
  FROM (SELECT unnest(string_split(genres, ';')) AS genre, appid, recommendations
        FROM raw_games WHERE appid IS NOT NULL AND genres IS NOT NULL)
  GROUP BY 1, 2 HAVING max(recommendations) IS NOT NULL
)
SELECT genre, CAST(rank AS INTEGER) AS rank, appid, recommendations FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY recommendations DESC, appid) AS rank FROM g
) WHERE rank <= 5
"""

# Distinct games and mean price per four-digit year, with changes from the previous year present.
YEARLY_TREND_SQL = r"""
WITH y AS (
  SELECT release_year, count(DISTINCT appid) AS games, avg(price) AS avg_price
  FROM raw_games WHERE regexp_full_match(release_year, '\d{4}') GROUP BY 1
)
SELECT release_year, games, avg_price,
       games - lag(games) OVER (ORDER BY release_year) AS games_change,
       avg_price - lag(avg_price) OVER (ORDER BY release_year) AS price_change
FROM y
"""

# Publishers with at least one percent of the rows naming a publisher.
HEAVY_HITTER_PUBLISHERS_SQL = """
SELECT publisher, count(*) AS approx_records FROM raw_games WHERE publisher IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM raw_games WHERE publisher IS NOT NULL)
"""

# Price versions per game with the interval each price held.
PRICE_HISTORY_SQL = """
WITH o AS (
  SELECT appid, processing_timestamp, price,
         row_number() OVER (PARTITION BY appid ORDER BY processing_timestamp) AS rn,
         lag(price) OVER (PARTITION BY appid ORDER BY processing_timestamp) AS prev
  FROM raw_games WHERE appid IS NOT NULL
)
SELECT appid, processing_timestamp AS valid_from, price,
       lag(price) OVER (PARTITION BY appid ORDER BY processing_timestamp) AS previous_price,
       lead(processing_timestamp) OVER (PARTITION BY appid ORDER BY processing_timestamp) AS valid_to
FROM o WHERE rn = 1 OR price IS DISTINCT FROM prev
"""

# Per-year statistics of the CSV records whose numeric text is valid, as the games flow lands them.
GAMES_END_TO_END_SQL = f"""
SELECT release_year, count(*) AS total_games, avg(price) AS avg_price,
       CAST(sum(recommendations) AS BIGINT) AS total_recommendations, avg(recommendations) AS avg_recommendations
FROM ({CSV_TYPED_SNAPSHOT_SQL}) GROUP BY 1
"""

# Moves between price categories at each game's price changes.
PRICE_CATEGORY_TRANSITIONS_SQL = f"""
WITH o AS (
  SELECT appid, processing_timestamp, price,
         row_number() OVER (PARTITION BY appid ORDER BY processing_timestamp) AS rn,
         lag(price) OVER (PARTITION BY appid ORDER BY processing_timestamp) AS prev
  FROM raw_games WHERE appid IS NOT NULL
), v AS (
  SELECT appid, price, lag(price) OVER (PARTITION BY appid ORDER BY processing_timestamp) AS prev_version,
         row_number() OVER (PARTITION BY appid ORDER BY processing_timestamp) AS vn
  FROM o WHERE rn = 1 OR price IS DISTINCT FROM prev
)
SELECT {_price_label("coalesce(prev_version, 0.0)")} AS from_category,
       {_price_label("coalesce(price, 0.0)")} AS to_category,
       count(*) AS changes
FROM v WHERE vn > 1 GROUP BY 1, 2
"""

# Ten games per month of landing whose recommendations grew most since an earlier month.
TRENDING_SQL = """
WITH m AS (
  SELECT substring(processing_timestamp, 1, 7) AS month, appid, max(name) AS name, max(recommendations) AS recommendations
  FROM raw_games WHERE appid IS NOT NULL AND recommendations IS NOT NULL GROUP BY 1, 2
), g AS (
  SELECT *, recommendations - max(recommendations) OVER (PARTITION BY appid ORDER BY month
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gain FROM m
), r AS (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY gain DESC, appid) AS INTEGER) AS rank, appid, name, recommendations, gain
  FROM g WHERE gain > 0
)
SELECT * FROM r WHERE rank <= 10
"""
