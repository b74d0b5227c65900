"""The language model against a plain dictionary version, the pipeline from end to end, and jobs on empty tables."""

import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidewater.llm import archives, hash_tree, jobs, perplexity
from tidewater.session import workspace

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the river runs past old mills and quiet farms where people trade bread salt wool for news from distant towns".split()


def padded(text):
    """Symbols of a text after three line breaks; a word that repeats the one before starts with a symbol of its own."""
    out, before, at = ["\n"] * 3, None, 0
    for word in text.split(" "):
        out += [" "] * (at > 0) + ["repeat" if word == before else word[:1], *word[1:]]
        before, at = word, at + 1
    return out


def plain_model(texts):
    """Shares of n-grams and what their contexts leave to the lower order, by the textbook formulas."""
    counts = {4: Counter(tuple(s[i : i + 4]) for s in map(padded, texts) for i in range(len(s) - 3))}
    for order in (3, 2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])
    share, rest = {}, {}
    for level in counts.values():
        n = Counter(level.values())
        y = n[1] / (n[1] + 2 * n[2])
        cut = [min(max(i - (i + 1) * y * n[i + 1] / n[i], 0.1), i) for i in (1, 2, 3)] if n[1] and n[2] and n[3] else [0.5] * 3
        total, freed = defaultdict(int), defaultdict(float)
        for gram, times in level.items():
            total[gram[:-1]] += times
            freed[gram[:-1]] += cut[min(times, 3) - 1]
        for gram, times in level.items():
            share[gram] = (times - cut[min(times, 3) - 1]) / total[gram[:-1]]
        rest |= {context: freed[context] / total[context] for context in total}
    return share, rest


def plain_score(text, share, rest):
    symbols, logs = padded(text), []
    for end in range(4, len(symbols) + 1):
        p = 1 / 65536
        for order in range(1, 5):
            gram = tuple(symbols[end - order : end])
            p = share.get(gram, 0) + rest.get(gram[:-1], 1) * p
        logs.append(-math.log(p))
    return sum(logs) / len(logs)


def test_scores_equal_a_plain_model(spark, monkeypatch):
    rng = random.Random(12)
    known = [" ".join(rng.choices(WORDS, k=30)) for _ in range(40)]
    asked = [*known[:5], "wool wool wool for news", "zyx qqq 123", "é", " ".join(rng.choices(WORDS, k=400))]
    share, rest = plain_model(known)
    model = perplexity.fit(perplexity.count_grams(spark.createDataFrame([(t,) for t in known], "text string")))
    rows = [*enumerate(asked), (90, None), (91, ""), (0, asked[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    for size in (perplexity.BLOCK_BYTES, 300):
        monkeypatch.setattr(perplexity, "BLOCK_BYTES", size)
        got = perplexity.log_perplexity(docs, model, ["doc_id"]).collect()
        assert sorted(r.doc_id for r in got) == sorted(i for i, _ in rows)
        for row in got:
            assert row.score == (None if row.doc_id >= 90 else pytest.approx(plain_score(asked[row.doc_id], share, rest), rel=1e-9))


def test_token_digests_equal_the_library(spark):
    texts = [None, "", "Straße 🙂\n\n  x", "don't stop " * 50]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {}
    for n, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[n] = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
    got = jobs.token_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), jobs.tokenizer_file())
    assert {r.doc_id: (r.n_tokens, r.ids_sha256) for r in got.collect()} == want


def write_tables(spark, rows, trusted):
    folder = workspace(spark, "tables")
    spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(trusted, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_pipeline_from_end_to_end(spark):
    # Prose, scrambled junk and a credential made up for the test.
    rng = random.Random(7)
    good = [" ".join(rng.choices(WORDS, k=60)) for _ in range(80)]
    junk = ["".join(rng.sample(t, len(t))) for t in good[:10]]
    good[3] += " password = " + "q7" * 10
    texts = good + good[:5] + junk + [None, ""]
    folder = write_tables(spark, [(n, t, "en", "s", len(t or "")) for n, t in enumerate(texts)], [(n, 1, 0) for n in range(0, 80, 2)])
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} <= set(range(80)) and len({r.doc_id for r in rows}) >= 76
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in rows:
        text = library.decode(np.frombuffer(row.tokens, "<u4").tolist(), skip_special_tokens=False)
        assert text == texts[row.doc_id].replace("password = " + "q7" * 10, "[SECRET]") and row.n_tokens * 4 == len(row.tokens)


@pytest.mark.parametrize("job", ["pipeline", "quality", "archives", "shards", "tokens"])
def test_empty_tables(spark, job):
    def archive():
        path = workspace(spark, "archives")
        archives.write_archives(archives.plan_records(spark.createDataFrame([], "page_id long, url string, html string")), path, "2025-01-01T00:00:00Z")
        return archives.read_pages(spark, path)

    folder = write_tables(spark, [], [])
    tree = hash_tree.even_tree(2, 2, 2)
    run = {
        "pipeline": lambda: corpus_pipeline.run(spark, folder),
        "quality": lambda: jobs.document_quality(spark, folder),
        "archives": archive,
        "shards": lambda: hash_tree.place(jobs.table(spark, folder, "documents"), tree, hash_tree.with_new_region(tree, "more", 8)),
        "tokens": lambda: jobs.document_tokens(spark, folder),
    }
    assert run[job]().agg(F.count(F.lit(1))).first()[0] == 0
