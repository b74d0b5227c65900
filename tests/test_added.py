import datetime as dt
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests.helpers import assert_same_rows
from tests.test_delivery import classify, game_fields
from tidewater.plans import delivery, games


def _category(p):
    p = 0.0 if p is None else p
    if p == 0:
        return "Free"
    if p < 10:
        return "Budget"
    if p < 30:
        return "Standard"
    if p < 60:
        return "Premium"
    return "Deluxe"


def _same(a, b):
    return (a is None and b is None) or (a is not None and b is not None and (a == b or (math.isnan(a) and math.isnan(b))))


def test_price_category_transitions(spark, tables):
    by_game = defaultdict(list)
    for r in pq.read_table(f"{tables}/raw_games.parquet").to_pylist():
        if r["appid"] is not None:
            by_game[r["appid"]].append((dt.datetime.fromisoformat(r["processing_timestamp"]), r["processing_timestamp"], r["price"]))
    moves = Counter()
    for seq in by_game.values():
        seq.sort(key=lambda x: (x[0], x[1]))
        prev_version = None
        for i, (_, _, p) in enumerate(seq):
            if i == 0 or not _same(p, seq[i - 1][2]):
                if i > 0:
                    moves[(_category(prev_version), _category(p))] += 1
                prev_version = p
    got = games.games_price_category_transitions(spark, tables).collect()
    assert_same_rows(got, [(a, b, n) for (a, b), n in moves.items()])


def test_dead_letter_trend(spark, tables):
    acc = defaultdict(Counter)
    for stream, name in (("energy", "energy_envelopes"), ("games", "game_envelopes")):
        for row in pq.read_table(f"{tables}/{name}.parquet").to_pylist():
            err, value = classify(row["data"])
            if not err and stream == "games":
                err, _ = game_fields(value)
            day = row["arrival_ts"].astimezone(dt.timezone.utc).strftime("%Y-%m-%d")
            c = acc[(stream, day)]
            c["records"] += 1
            if err:
                c["failed"] += 1
                c[err] += 1
    want = [(s, d, c["records"], c["failed"], c["failed"] / c["records"], c["bad_base64"], c["bad_utf8"],
             c["bad_json"], c["bad_field"]) for (s, d), c in acc.items()]
    assert_same_rows(delivery.dead_letter_trend(spark, tables).collect(), want)


def test_top_in_genre_with_one_hot_genre(spark):
    import random

    from tidewater.operators.catalog import top_in_genre

    rng = random.Random(11)
    rows = []
    # Landed games made up for the test: "Indie" is on almost every row, so one group holds most of the data.
    for i in range(4000):
        genres = "Indie" if i % 10 else "Indie;Action"
        rows.append((f"{i:05d}", genres, rng.choice([None, rng.randint(0, 50)])))
    df = spark.createDataFrame(rows, "appid string, genres string, recommendations bigint")
    best = defaultdict(dict)
    for appid, genres, rec in rows:
        for g in genres.split(";"):
            if rec is not None:
                best[g][appid] = max(rec, best[g].get(appid, rec))
    want = []
    for g, games_ in best.items():
        ranked = sorted(games_.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        want += [(g, i + 1, a, r) for i, (a, r) in enumerate(ranked)]
    assert sorted(map(tuple, top_in_genre(df, 5).collect())) == sorted(want)


def test_price_category_transitions_match_sql(spark, tables):
    from tests.helpers import duck_rows
    from tidewater.plans import games_sql

    got = games.games_price_category_transitions(spark, tables).collect()
    assert_same_rows(got, duck_rows(tables, games_sql.PRICE_CATEGORY_TRANSITIONS_SQL))


def test_developer_release_cadence(spark, tables):
    latest = {}
    for r in pq.read_table(f"{tables}/raw_games.parquet").to_pylist():
        if r["appid"] is None:
            continue
        t = dt.datetime.fromisoformat(r["processing_timestamp"])
        if r["appid"] not in latest or t > latest[r["appid"]][0]:
            latest[r["appid"]] = (t, r)
    months = {m: i + 1 for i, m in enumerate(["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct",
                                              "Nov", "Dec"])}

    def parse(text):
        import re

        if text is None:
            return None
        text = text.strip()
        m = re.fullmatch(r"([A-Z][a-z]{2}) (\d{1,2}), (\d{4})", text) or None
        if m:
            mon, day, year = m.group(1), m.group(2), m.group(3)
        else:
            m = re.fullmatch(r"(\d{1,2}) ([A-Z][a-z]{2}), (\d{4})", text)
            if not m:
                return None
            day, mon, year = m.group(1), m.group(2), m.group(3)
        if mon not in months:
            return None
        try:
            return dt.date(int(year), months[mon], int(day))
        except ValueError:
            return None

    by_dev = defaultdict(list)
    for _, r in latest.values():
        d = parse(r["release_date"])
        if r["developer"] is not None and d is not None:
            by_dev[r["developer"]].append(d)
    want = []
    for dev, days in by_dev.items():
        days.sort()
        gaps = [(b - a).days for a, b in zip(days, days[1:])]
        want.append((dev, len(days), days[0].isoformat(), days[-1].isoformat(),
                     sum(gaps) / len(gaps) if gaps else None, max(gaps) if gaps else None))
    assert_same_rows(games.games_developer_release_cadence(spark, tables).collect(), want)
