import math
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tidewater.operators.similarity import near_duplicate_names
from tidewater.plans import models


@pytest.fixture(scope="module")
def big(data_root):
    return os.path.join(data_root, "sf0.1")


def test_forecast_quality(spark, big):
    rows = models.energy_demand_forecast(spark, big).collect()
    assert all(r.fecha >= "2024-10-01" for r in rows)
    errors = [abs(r.predicted - r.actual) / abs(r.actual) for r in rows if r.actual != 0]
    assert errors and sum(errors) / len(errors) <= 0.10


def test_classifier_beats_majority(spark, big):
    rows = models.games_popularity_classifier(spark, big).collect()
    raw = [r for r in pq.read_table(f"{big}/raw_games.parquet").to_pylist() if r["appid"] is not None]
    cut = "2025-05-01T00:00:00"
    train = [r for r in raw if r["processing_timestamp"][:19] < cut]
    test = [r for r in raw if r["processing_timestamp"][:19] >= cut]
    assert len(rows) == len(test)
    majority = Counter(r["popularity"] for r in train).most_common(1)[0][0]
    baseline = sum(r["popularity"] == majority for r in test) / len(test)
    accuracy = sum(r.predicted == r.popularity for r in rows) / len(rows)
    assert accuracy >= baseline + 0.05
    assert {r.predicted for r in rows} <= {"New", "Low", "Medium", "High", "Very High"}


def _check_kmeans(assignments, vectors, k):
    members = defaultdict(list)
    for key, cluster in assignments.items():
        members[cluster].append(vectors[key])
    centres = {c: [sum(col) / len(vs) for col in zip(*vs)] for c, vs in members.items()}
    if len({tuple(v) for v in vectors.values()}) >= k:
        assert set(centres) == set(range(k))
    for key, cluster in assignments.items():
        v = vectors[key]
        own = math.dist(v, centres[cluster])
        assert all(own <= math.dist(v, c) + 1e-9 for c in centres.values())


def test_day_profile_clusters_laws(spark, tables):
    shape = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{2}:\d{2}")
    hourly = defaultdict(list)
    for r in pq.read_table(f"{tables}/demand_readings.parquet").to_pylist():
        ts = r["timestamp_origen"]
        if r["tipo"] == "Real" and r["valor"] is not None and ts and shape.fullmatch(ts):
            hourly[(r["area_id"], ts[:10], int(ts[11:13]))].append(r["valor"])
    days = defaultdict(dict)
    for (a, f, h), vs in hourly.items():
        days[(a, f)][h] = sum(vs) / len(vs)
    vectors = {}
    for key, hours in days.items():
        if sorted(hours) == list(range(24)):
            m = sum(hours[h] for h in range(24)) / 24
            if m != 0:
                vectors[key] = [hours[h] / m for h in range(24)]
    got = {(r.area_id, r.fecha): r.cluster for r in models.energy_day_profile_clusters(spark, tables).collect()}
    assert set(got) == set(vectors)
    _check_kmeans(got, vectors, 4)


def test_genre_clusters_laws(spark, tables):
    latest = {}
    for r in pq.read_table(f"{tables}/raw_games.parquet").to_pylist():
        if r["appid"] is None:
            continue
        if r["appid"] not in latest or r["processing_timestamp"] > latest[r["appid"]]["processing_timestamp"]:
            latest[r["appid"]] = r
    sets = {}
    for a, r in latest.items():
        toks = {unicodedata.normalize("NFKC", t).strip().lower() for t in (r["genres"] or "").split(";")} - {""}
        if toks and r["genres"] is not None:
            sets[a] = toks
    vocab = sorted(set().union(*sets.values()))
    vectors = {a: [1.0 if g in s else 0.0 for g in vocab] for a, s in sets.items()}
    got = {r.appid: r.cluster for r in models.games_genre_clusters(spark, tables).collect()}
    assert set(got) == set(vectors)
    _check_kmeans(got, vectors, 8)


def _shingles(name):
    n = re.sub(r"\s+", " ", unicodedata.normalize("NFKC", name).lower()).strip()
    return {n} if len(n) < 3 else {n[i:i + 3] for i in range(len(n) - 2)}


def test_near_duplicates_recall_and_exactness(spark, tables):
    triples = {(r["appid"], r["developer"], r["name"]) for r in pq.read_table(f"{tables}/raw_games.parquet").to_pylist()
               if r["appid"] is not None and r["developer"] is not None and r["name"] is not None}
    by_dev = defaultdict(list)
    for a, d, n in triples:
        by_dev[d].append((a, _shingles(n)))
    best = {}
    for d, items in by_dev.items():
        for i, (a, s) in enumerate(items):
            for b, t in items[i + 1:]:
                if a == b:
                    continue
                key = (min(a, b), max(a, b), d)
                sim = len(s & t) / len(s | t)
                best[key] = max(best.get(key, 0.0), sim)
    truth = {k for k, v in best.items() if v >= 0.8}
    got = {(r.appid_a, r.appid_b, r.developer): r.similarity for r in models.games_near_duplicate_names(spark, tables).collect()}
    assert len(truth & set(got)) >= 0.9 * len(truth)
    for k, sim in got.items():
        assert sim >= 0.7 and math.isclose(sim, best[k], rel_tol=1e-12)


def test_candidates_are_scored_where_they_meet(spark):
    """Names made up for the test. Pairs that aren't similar must not be shuffled on, so the join itself compares the shingles."""
    games = [("1", "Dev", "Silver Harbor Online"), ("2", "Dev", "silver  harbor online"), ("3", "Dev", "Silver Harbor Online 2"),
             ("3", "Dev", "Something Else"), ("4", "Dev", "Something Else"), ("5", "Other", "Silver Harbor Online"), ("6", "Dev", None)]
    pairs = near_duplicate_names(spark.createDataFrame(games, "appid string, developer string, name string"))
    one, two = _shingles("Silver Harbor Online"), _shingles("Silver Harbor Online 2")
    assert {tuple(r) for r in pairs.collect()} == {
        ("1", "2", "Dev", 1.0), ("1", "3", "Dev", len(one) / len(two)), ("2", "3", "Dev", len(one) / len(two)), ("3", "4", "Dev", 1.0)}
    joins = [line for line in pairs._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
    assert any("array_intersect" in line for line in joins)
