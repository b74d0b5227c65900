import math
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest

from tests.helpers import assert_same_rows, duck_rows
from tidewater.plans import games
from tidewater.plans import games_sql as sql

CASES = [
    (games.games_csv_validation, sql.CSV_VALIDATION_SQL),
    (games.games_csv_typed_snapshot, sql.CSV_TYPED_SNAPSHOT_SQL),
    (games.games_duplicate_listings, sql.DUPLICATE_LISTINGS_SQL),
    (games.games_release_calendar, sql.RELEASE_CALENDAR_SQL),
    (games.games_label_audit, sql.LABEL_AUDIT_SQL),
    (games.games_year_category_cube, sql.YEAR_CATEGORY_CUBE_SQL),
    (games.games_top_developers, sql.TOP_DEVELOPERS_SQL),
    (games.games_top_in_genre, sql.TOP_IN_GENRE_SQL),
    (games.games_yearly_trend, sql.YEARLY_TREND_SQL),
    (games.games_heavy_hitter_publishers, sql.HEAVY_HITTER_PUBLISHERS_SQL),
    (games.games_price_history, sql.PRICE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, statement):
    assert_same_rows(job(spark, tables).collect(), duck_rows(tables, statement))


@pytest.mark.parametrize("job,statement", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_matches_sql_on_odd_rows(spark, data_root, job, statement):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd).collect(), duck_rows(odd, statement))


def _clean(genres):
    seen = {}
    for t in genres.split(";"):
        t = unicodedata.normalize("NFKC", t).strip().lower()
        if t:
            seen.setdefault(t, None)
    return list(seen)


def _raw_rows(tables):
    con = duckdb.connect()
    return con.execute(f"SELECT genres, price, recommendations FROM read_parquet('{tables}/raw_games.parquet')").fetchall()


def test_clean_genre_rollup_brute_force(spark, tables):
    acc = defaultdict(lambda: [0, [], []])
    for genres, price, rec in _raw_rows(tables):
        if genres is None:
            continue
        for g in _clean(genres):
            acc[g][0] += 1
            if price is not None:
                acc[g][1].append(price)
            if rec is not None:
                acc[g][2].append(rec)
    expected = [
        (g, n, (sum(p) / len(p)) if p else None, sum(r) if r else None, (sum(r) / len(r)) if r else None)
        for g, (n, p, r) in acc.items()
    ]
    assert_same_rows(games.games_genre_clean_rollup(spark, tables).collect(), expected)


def test_genre_pairs_brute_force(spark, tables):
    pairs = Counter()
    for genres, _, _ in _raw_rows(tables):
        if genres is None:
            continue
        tokens = sorted(_clean(genres))
        for i, a in enumerate(tokens):
            for b in tokens[i + 1:]:
                pairs[(a, b)] += 1
    assert_same_rows(games.games_genre_pairs(spark, tables).collect(), [(a, b, n) for (a, b), n in pairs.items()])


def test_distinct_developers_within_five_percent(spark, tables):
    exact = dict(duck_rows(tables, "SELECT release_year, count(DISTINCT developer) FROM raw_games GROUP BY 1"))
    for r in games.games_distinct_developers_approx(spark, tables).collect():
        assert abs(r.approx_developers - exact[r.release_year]) <= 0.05 * exact[r.release_year]


def test_price_quantiles_rank_error(spark, tables):
    values = defaultdict(list)
    for genres, price, _ in _raw_rows(tables):
        if genres is None or price is None or math.isnan(price):
            continue
        for g in genres.split(";"):
            values[g].append(price)
    for r in games.games_price_quantiles_approx(spark, tables).collect():
        vals = sorted(values[r.genre])
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * r.n)
            lo, hi = max(1, target - int(0.01 * r.n)), min(r.n, target + int(0.01 * r.n))
            assert vals[lo - 1] <= got <= vals[hi - 1]


def test_price_history_hot_game_spread_over_partitions(spark):
    import datetime as dt
    import random

    from tidewater.operators.catalog import price_history

    rng = random.Random(3)
    rows = []
    # Landings made up for the test: game "hot" has most rows, with repeated prices, nulls and NaN.
    for i in range(3000):
        ts = (dt.datetime(2025, 1, 1) + dt.timedelta(seconds=37 * i)).strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"
        price = rng.choice([9.99, 9.99, 9.99, 19.99, None, float("nan")])
        rows.append(("hot", ts, price))
    for g in range(40):
        for i in range(5):
            ts = f"2025-02-{i + 1:02d}T00:00:00.000000+00:00"
            rows.append((f"g{g}", ts, float(i // 2)))
    df = spark.createDataFrame(rows, "appid string, processing_timestamp string, price double")
    got = price_history(df, partitions=8).collect()

    def same(a, b):
        return (a is None and b is None) or (a is not None and b is not None and (a == b or (math.isnan(a) and math.isnan(b))))

    want = []
    by_game = defaultdict(list)
    for a, ts, p in rows:
        by_game[a].append((ts, p))
    for a, seq in by_game.items():
        seq.sort()
        starts = [i for i in range(len(seq)) if i == 0 or not same(seq[i][1], seq[i - 1][1])]
        for n, i in enumerate(starts):
            prev = seq[starts[n - 1]][1] if n else None
            nxt = seq[starts[n + 1]][0] if n + 1 < len(starts) else None
            want.append((a, seq[i][0], seq[i][1], prev, nxt))
    from tests.helpers import assert_same_rows

    assert_same_rows(got, want)
