"""Operators against brute force on small rows made up here, odd ones included."""

import glob
import hashlib
import os
import random
import re
import time
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import archives, hash_tree, jobs, links, mixing, pair_bpe, repeats, secret_scan, simhash, top_scores, vector_duplicates
from tidewater.llm.perplexity import QualityFilter
from tidewater.session import workspace

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
DOC = "doc_id long, text string, lang string, source string, n_chars long, secrets string"


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    passages = [prose(rng, 14) for _ in range(5)]
    rows = [(i, prose(rng, rng.randint(0, 8)) + rng.choice(passages) + prose(rng, 5)) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "  \n"), (63, "ab" * 300), (64, rows[3][1]), (64, rows[3][1]), (None, rows[5][1] + " x"), (65, "Straße İ ſecret \x01 🙂")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", None if i == 7 else "s", len(t or ""), "clash") for i, t in texts], DOC).repartition(3)


def same(rows, expected):
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, expected))


def closed(n, linked):
    """Group number of each of n items: the smallest item reachable over ``linked``."""
    group = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_simhash_groups(docs, texts):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(len(words) - 3, 1))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for _, t in texts]
    group = closed(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    first = {g: min((i for (i, _), x in zip(texts, group) if x == g and i is not None), default=None) for g in group}
    same(simhash.near_duplicates(docs, block=3).collect(), [(i, f"{p:016x}", first[g]) for (i, _), p, g in zip(texts, prints, group)])
    kept = [r.doc_id for r in simhash.one_of_each(docs).collect()]
    assert sorted(i for i in kept if i is not None) == sorted({f for f in first.values() if f is not None})


def test_one_row_of_each_group(spark):
    a, b, c = ("one two three four five", "six seven eight nine ten", "red green blue black white")
    rows = [(1, a), (None, a), (2, b), (2, c), (2, c), (None, "x y z"), (None, "x y z")]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    same(kept, [(1, a), (2, b), (2, c), (None, "x y z")])


def test_position_sets_cover_every_pair():
    from itertools import combinations

    for bits in range(8):
        sets = simhash.position_sets(bits)
        assert all(any(set(s) <= set(shared) for s in sets) for shared in combinations(range(8), 8 - bits))


def test_repeated_passages(docs, texts, monkeypatch):
    length, data = 40, [(i, (t or "").encode()) for i, t in texts]
    starts = {}
    for n, (_, b) in enumerate(data):
        for s in range(len(b) - length + 1):
            starts.setdefault(b[s : s + length], set()).add((n, s))
    expected = []
    for i, b in data:
        gone = bytearray(len(b))
        for s in range(len(b) - length + 1):
            if len(starts[b[s : s + length]]) > 1:
                gone[s : s + length] = b"\1" * length
        runs = len(re.findall(b"\1+", bytes(gone)))
        expected.append((i, len(b), sum(gone), runs, hashlib.sha256(bytes(x for x, g in zip(b, gone) if not g)).hexdigest()))
    monkeypatch.setattr(repeats, "MERGE_WINDOWS", 300)
    for split_at in (2000, 4):
        same(repeats.removal_report(docs, length, 10, split_at).collect(), expected)


def test_repeated_passages_leave_the_text(spark, tmp_path, monkeypatch):
    # Words made up for the test.
    rng = np.random.default_rng(12)
    words = lambda n: " ".join(rng.integers(97, 123, 8, dtype=np.uint8).tobytes().decode() for _ in range(n))
    passage, alone = f" {words(60)} ", [words(80), f"é{words(70)}ü", "", words(5)]
    around = [("Zoë: " + words(30) + ".", "!" + words(20)), (words(10) + "?", "€" + words(90))]
    texts = [*alone, *(passage.join(ends) for ends in around), "ä" * 300, "ä" * 201 + "x"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(repeats, "KEPT_BYTES", 500)
    rows = {r.doc_id: r for r in jobs.document_repeats(spark, str(tmp_path)).collect()}
    assert [rows[n].text for n in range(6)] == [*alone, *map("".join, around)]
    assert rows[6].text == ""
    assert rows[7].text == "x"
    assert all(r.kept_bytes == r.n_bytes - r.n_removed and r.n_bytes == len(texts[n].encode()) for n, r in rows.items())


def test_characters_cut_in_two_stay_readable(spark):
    # Texts share 40 bytes that begin inside a character: é is C3 A9, ĩ is C4 A9.
    shared = "abcdefghijklmnopqrstuvwxyz0123456789ABC"
    docs = spark.createDataFrame([(1, "1é" + shared + "!"), (2, "2ĩ" + shared + "?")], "doc_id long, text string")
    left = repeats.remove_repeats(docs, 40, 10).select("doc_id", "kept", "removed", repeats.kept_text().alias("text"))
    assert [(r.doc_id, bytes(r.kept), [tuple(s) for s in r.removed], r.text) for r in left.orderBy("doc_id").collect()] == [
        (1, b"1\xc3!", [(2, 42)], "1\ufffd!"),
        (2, b"2\xc4?", [(2, 42)], "2\ufffd?"),
    ]


def test_windows_of_one_passage_spread_over_buckets():
    rng = np.random.default_rng(2)
    letters = lambda n: rng.integers(97, 123, n, dtype=np.uint8).tobytes()
    shared, n = letters(39), 400
    parts = [letters(1) + shared + letters(1) for _ in range(n)]
    zero = np.zeros(n, np.int64)
    rows = pa.RecordBatch.from_pydict({"uid": np.arange(n), "anchor": zero, "start": zero, "blocks": zero + 2, "block": zero, "part": parts})
    sizes = {}
    for batch in repeats._shards(40, 8)(iter([rows])):
        for row in batch.to_pylist():
            if row["windows"]:
                sizes[row["bucket"]] = sizes.get(row["bucket"], 0) + len(row["windows"])
    assert len(sizes) == 8 and max(sizes.values()) < sum(sizes.values()) / 2


def test_long_texts_keep_what_stands_once(spark, monkeypatch):
    data = np.random.default_rng(8).integers(97, 123, (1 << 20) + 5000, dtype=np.uint8)
    whole = [np.concatenate(c) for c in zip(*repeats.find_anchors(data[:9000], 400, 100))]
    row = spark.createDataFrame([(1, data.tobytes().decode())], "doc_id long, text string")
    assert [r.n_removed for r in repeats.removal_report(row).collect()] == [0]
    for piece in (50, 1000):
        monkeypatch.setattr(repeats, "PIECE", piece)
        pieces = [np.concatenate(c) for c in zip(*repeats.find_anchors(data[:9000], 400, 100))]
        assert all(np.array_equal(a, b) for a, b in zip(whole, pieces, strict=True))


def test_texts_without_repeats_store_little(spark, monkeypatch):
    rng, stored = np.random.default_rng(5), []
    rows = [(n, rng.integers(97, 123, 20_000, dtype=np.uint8).tobytes().decode()) for n in range(200)]

    def settle(df, name):
        table = links.settle(df, name)
        stored.extend(os.path.getsize(urlparse(f).path) for f in table.inputFiles())
        return table

    monkeypatch.setattr(repeats, "settle", settle)
    report = repeats.removal_report(spark.createDataFrame(rows, "doc_id long, text string").coalesce(4))
    assert report.agg(F.sum("n_removed")).first()[0] == 0
    assert sum(stored) < 0.4 * 200 * 20_000


def test_settled_tables_leave_no_shuffle_files(spark, tmp_path):
    local = spark.sparkContext._temp_dir.split("/spark-")[0]
    shuffles = lambda: set(glob.glob(f"{local}/blockmgr-*/*/shuffle_*.data"))
    before = shuffles()
    table = links.settle(spark.range(1000).repartition(4, "id"), "numbers")
    for _ in range(100):
        if not shuffles() - before:
            break
        time.sleep(0.1)
    assert not shuffles() - before
    assert table.count() == 1000
    assert spark.conf.get(links.SHUFFLE_CLEANUP) == "false"


def test_secrets(spark, docs, texts):
    assign = re.compile(secret_scan.ASSIGN[4:], re.I | re.A)
    # Credentials made up for the test.
    token = hashlib.sha256(b"made up").hexdigest()
    rows = [(n, t) for n, (_, t) in enumerate(texts)] + [
        (100, f"a é🙂 Token: {token[:20]}; token=secret: abcdefghijklmnop AKIA{'Q7' * 8} \x01 {token} key {token.upper()[:32]}"),
        (101, "API-KEY api_key = 'short' password==abcdefghijklmn"),
    ]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    for row in found.collect():
        text = row.text or ""
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert [tuple(s) for s in row.secrets if s.kind < 3] == sorted(want)
        if row.doc_id == 100:
            assert token.upper()[:32] in [text[s.start : s.stop] for s in row.secrets if s.kind == 3]
    clean = {r.doc_id: r.text for r in secret_scan.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert token not in clean[100] and clean[60] is None and clean[0] == rows[0][1]


def test_random_keys_in_paths(spark):
    # Keys made up for the test.
    rng = random.Random(6)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(symbols, k=40)) for _ in range(20)]
    keys += ["7" + "/".join("".join(rng.choices(symbols, k=13)) for _ in range(3)) for _ in range(5)]
    rows = [(n, f"see https://a.example/download-file/{key} or my_file-{key}/more") for n, key in enumerate(keys)]
    clean = secret_scan.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.doc_id for r in clean if keys[r.doc_id] in r.text] == []


def test_many_secrets_in_one_text(spark):
    # Credentials made up for the test.
    digests = [hashlib.sha256(str(n).encode()).hexdigest() for n in range(20_000)]
    rows = [(size, "\n".join(f"é {d} x" for d in digests[:size])) for size in (255, 256, 257, 2_000, 20_000)]
    seconds = {}
    for size, text in rows:
        table = spark.createDataFrame([(size, text)], "doc_id long, text string")
        started = time.monotonic()
        (row,) = secret_scan.redact(table).collect()
        seconds[size] = time.monotonic() - started
        assert row.text == "\n".join(["é [SECRET] x"] * size)
    assert seconds[20_000] < 10 * seconds[2_000]


def test_callers_columns_survive(spark):
    # Prose and a credential made up for the test; every name is one that a step uses itself.
    names = "length score n high bar kept block rows order gram share rest __block __lang __length c0 c1 secrets runs assign access hex __tokens".split()
    names += "topic weight copies copy probability sampled tokens wanted value col count unnamed id hash component_id fingerprint row again __row __again".split()
    rng = random.Random(3)
    texts = [prose(rng, 40) for _ in range(30)]
    texts[4] += " password=" + "k3" * 9
    rows = [(n, t, "en", "s", *(f"{name}{n}" for name in names)) for n, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"`{n}` string" for n in names))
    kept = QualityFilter(docs, docs.select("doc_id")).keep(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows)
    same(kept.collect(), rows)
    same(simhash.one_of_each(docs).collect(), rows)
    clean = [(*r[:1], r[1].replace("password=" + "k3" * 9, "[SECRET]"), *r[2:]) for r in rows]
    same(secret_scan.redact(docs).collect(), clean)
    drawn = mixing.draw(docs, F.lit("t"), F.char_length("text"))
    assert drawn.columns == docs.columns and set(map(tuple, drawn.collect())) == set(rows)


def test_bpe_equals_library(docs, texts):
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    odd = [*(t for _, t in texts), "<|endoftext|>a <|endoftext|><|endoftext|>", " a   b \n\n c\t ", "aaaaaaa " * 4, "don't ½² ٣日本  x"]
    packed = pair_bpe.encode_texts(odd, pair_bpe.Vocabulary(jobs.tokenizer_file(folder)))
    assert [np.frombuffer(p, "<u4").tolist() for p in packed] == [library.encode(t or "", add_special_tokens=False).ids for t in odd]
    rows = jobs.token_digests(docs, jobs.tokenizer_file(folder)).collect()
    same([(r.doc_id, r.decoded_sha256) for r in rows], [(i, hashlib.sha256((t or "").encode()).hexdigest()) for i, t in texts])


def test_archives_round_trip(spark):
    page = "<p>" + "x" * 1200 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n é🙂</p>"
    rows = [(1, "http://a", page), (2, "http://b", page), (3, None, None), (4, "u\r\nX: y", "short"), (5, "v", "short"), (6, "w", "\r\n\r\n"), (7, "z", page), (8, "q", "é" * 900)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for size in (1 << 20, 500):
        path = workspace(spark, "archives")
        archives.write_archives(archives.plan_records(pages), path, "2025-01-01T00:00:00Z", size)
        expected = []
        for i, _, html in rows:
            data = (html or "").encode()
            again = html == page and i != 7
            expected.append((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", 7 if again else None))
        same(archives.read_pages(spark, path).collect(), expected)


def vectors(spark):
    rng = np.random.default_rng(5)
    centre = rng.standard_normal((12, 24))
    rows = [(n, (centre[n % 12] + 0.15 * rng.standard_normal(24)).tolist(), None if n == 9 else n % 12 % 3) for n in range(240)]
    rows += [(300, None, 1), (301, [0.0] * 24, 1), (302, [float("nan")] * 24, 1), (303, [None] * 24, 1), (304, [], 1), *((n, rows[0][1], rows[0][2]) for n in range(305, 340))]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def test_vector_duplicates(spark):
    rows, table = vectors(spark)
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and i < 300 or i >= 305}
    label = {i: x for i, _, x in rows}
    links = {i: {j for j in usable if j != i and label[i] == label[j] and usable[i] @ usable[j] >= 0.93} for i in usable}
    got = {r.vec_id: r for r in vector_duplicates.near_duplicate_vectors(table, block=20).collect()}
    assert len(got) == len(rows)
    assert all(got[i].n_links <= len(links.get(i, ())) for i in got)
    assert sum(r.n_links for r in got.values()) >= 0.95 * sum(map(len, links.values()))
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_top_scores(spark):
    rows, table = vectors(spark)
    whole = {i: np.pad(np.floor(256 * np.array(v, float)), (0, 24 - len(v))).astype(int) for i, v, _ in rows if v is not None and None not in v and not np.isnan(v).any()}
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    same(top_scores.top_inner_products(table, F.col("vec_id") % 50 == 0, shard_rows=60).collect(), expected)


def test_top_scores_of_short_vectors(spark):
    rng = np.random.default_rng(6)
    rows = [(n, (rng.integers(-9, 9, n % 4) / 4).tolist()) for n in range(900)]
    whole = {i: np.pad(np.floor(256 * np.array(v)), (0, 3 - len(v))).astype(int) for i, v in rows}
    expected = []
    for q in range(0, 900, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for shard_rows in (300, 5000):
        same(top_scores.top_inner_products(table, F.col("vec_id") % 50 == 0, shard_rows=shard_rows).collect(), expected)


def test_shards_move_only_into_the_new_one(docs, texts):
    tree = hash_tree.even_tree(2, 2, 2)
    rows = hash_tree.place(docs, tree, hash_tree.with_new_region(tree, "more", 8)).collect()
    assert len(rows) == len(texts) and all(r.grown_shard in (r.shard, 8) for r in rows)
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_raking_meets_the_margins(spark):
    rng = random.Random(1)
    rows = [(n, "w" * rng.randint(1, 900), rng.choice("aab"), rng.choice("xyyyy")) for n in range(400)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    cells = mixing.rake(mixing.tempered_cells(docs.withColumn("topic", mixing.text_form(F.col("text"))), F.char_length("text"), 0.5))
    for name in mixing.MARGINS:
        for row in cells.groupBy(name).agg(F.sum("weight").alias("w"), F.first(f"target_{name}").alias("t")).collect():
            assert row.w == pytest.approx(row.t, abs=1e-3)
    mixed = mixing.mixed(docs, mixing.text_form(F.col("text")), F.char_length("text")).collect()
    assert len(mixed) == len(rows) and all(0 <= r.probability <= 1 for r in mixed)


def test_a_rare_cell_leaves_the_others_whole(spark):
    rows = [(n, "w" * 5000, "common", "x") for n in range(300)] + [(300, "w" * 10, "rare", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    mixed = {r.doc_id: r for r in mixing.mixed(docs, F.lit("t"), F.char_length("text")).collect()}
    assert min(r.probability for r in mixed.values()) > 0.99 and mixed[300].copies > 1
    assert sum(r.copies for r in mixed.values() if r.source == "common") > 290


def test_quality_outside_latin_and_with_few_labels(spark):
    # Made-up prose of a few Russian words; junk has the same letters in any order.
    rng = random.Random(9)
    words = "море ветер берег лодка парус волна остров камень песок чайка".split()
    good = [" ".join(rng.choices(words, k=40)) for _ in range(60)]
    junk = ["".join(rng.sample(t, len(t))) for t in good[:20]]
    rows = [(n, t, "ru") for n, t in enumerate(good + junk)] + [(80, junk[0][:90], "xx"), (81, good[0][:90], "xx"), (82, None, "ru")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r for r in QualityFilter(docs, docs.filter("doc_id < 40")).verdicts().collect()}
    assert len(kept) == len(rows) and all(np.isfinite(r.highest_perplexity) for r in kept.values())
    assert [n for n, r in kept.items() if r.kept != (n < 60 or n == 81)] == []


def test_quality_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = jobs.table(spark, folder, "documents"), jobs.table(spark, folder, "labels")
    trusted = jobs.trusted_documents(spark, folder).filter("doc_id % 2 = 0")
    judged = QualityFilter(docs, trusted).verdicts().join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    good, bad = [r.kept for r in judged if r.quality == 1 and not r.toxic], [r.kept for r in judged if r.quality == 0]
    assert np.mean(good) > 0.95 and np.mean(bad) < 0.15


@pytest.mark.parametrize("job", ["text", "vectors", "mix", "secrets", "repeats", "search"])
def test_empty_tables(spark, docs, job):
    none, empty = docs.limit(0), spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    run = {
        "text": lambda: simhash.near_duplicates(none),
        "vectors": lambda: vector_duplicates.near_duplicate_vectors(empty),
        "mix": lambda: mixing.mixed(none, mixing.text_form(F.col("text")), F.char_length("text")),
        "secrets": lambda: secret_scan.redact(none),
        "repeats": lambda: repeats.removal_report(none),
        "search": lambda: top_scores.top_inner_products(empty, F.col("vec_id") % 50 == 0),
    }
    assert run[job]().count() == 0
