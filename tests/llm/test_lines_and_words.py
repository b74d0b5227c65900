"""Line rules, spelling variants and tokenizer alignment against brute force over whole texts."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate
from types import SimpleNamespace

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import jobs, line_rules, spelling, token_spans
from tidewater.llm.pair_bpe import byte_letters

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The harvest was late that year, and the mill stood still until October. "


def odd_texts():
    rng = random.Random(3)
    words = ["grain", "grains", "Grain", "mill", "mills", "naïve", "naive", "été", "don't", "it's", "日本語", "😀", "x▁y", "<s>", "<|endoftext|>", "\n", "\t", "  ", "3.14", "graïn"]
    mixed = [" ".join(rng.choice(words) for _ in range(rng.randrange(80))) for _ in range(60)]
    return [None, "", " ", "\n \n", "a", *mixed, *mixed[:5], PROSE * 400, " lead", "trail ", "é" * 3000, " wide ", "a\r\nb\r\n"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = list(enumerate(odd_texts()))
    # columns with the names that the operators use themselves
    extra = [F.lit("mine").alias(c) for c in ("words", "found", "block", "pairs", "n", "word", "kept")]
    return spark.createDataFrame(rows, "doc_id long, text string").select("*", *extra).repartition(3)


def repeated_words(words):
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)})


def test_line_measures(odd):
    got = {r.doc_id: r for r in line_rules.line_report(odd).collect()}
    for doc, text in enumerate(odd_texts()):
        text = text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        repeated = repeated_words(words)
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeated)
        row = got[doc]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))
        assert not (row.kept and row.base_failed)


def test_failing_lines_go_and_bare_texts_with_them(spark):
    # made-up page furniture around prose
    rng = random.Random(2)
    prose = "\n".join(" ".join("".join(rng.choices("aeilnrst", k=6)) for _ in range(12)) + "." for _ in range(12))
    menu, notice, headline = "Home | News | Sport | Weather", "Copyright 2024 Mill Town. All rights reserved.", "Latest headlines today"
    page = "\n".join([menu, prose, "", headline, notice])
    shouting = "\n".join([prose[:300], *["WIN!! BIG!! PRIZES!! TODAY!! " * 4] * 6])
    docs = spark.createDataFrame([(1, page, "a"), (2, shouting, "b"), (3, None, "c"), (4, prose, "d")], "doc_id long, text string, kept string")
    assert {(r.doc_id, r.text, r.kept) for r in line_rules.clean(docs).collect()} == {(1, prose + "\n", "a"), (4, prose, "d")}


def test_long_texts_take_time_in_proportion(spark):
    text = " ".join(str(i * i) for i in range(200_000))
    (row,) = line_rules.line_report(spark.createDataFrame([(1, f"{text} {text}")], "doc_id long, text string")).collect()
    assert (row.n_words, row.n_repeat_words) == (400_000, 400_000)


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


@pytest.mark.parametrize("list_words", [spelling.LIST_WORDS, 4])
def test_near_words_are_all_found_once(spark, list_words):
    rng = random.Random(8)
    words = sorted({"".join(rng.choice("abé") for _ in range(rng.randrange(5, 9))) for _ in range(500)})
    counts = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    got = sorted(map(tuple, spelling.near_words(counts, list_words).collect()))
    assert got == sorted((a, b, j) for a in words for j, b in enumerate(words) if near(a, b))


def test_forms_and_roots(spark):
    counts = {"colour": 40, "color": 15, "colr": 7, "coloor": 3, "colouur": 20, "harbor": 5, "harbors": 9, "alone": 3, "ünder": 8, "under": 8, "udder": 4}
    rows = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert {w: (r.form, r.root, r.n_near, r.form_n) for w, r in rows.items()} == {
        "colour": (None, "colour", 3, None), "color": ("colour", "colour", 3, 40), "colr": ("color", "colour", 1, 15),
        "coloor": ("colour", "colour", 2, 40), "colouur": ("colour", "colour", 1, 40), "harbor": (None, "harbor", 1, None),
        "harbors": (None, "harbors", 1, None), "alone": (None, "alone", 0, None), "ünder": (None, "ünder", 1, None),
        "under": (None, "under", 2, None), "udder": ("under", "under", 1, 8),
    }


def test_vocabulary_counts_whole_texts(odd):
    want = Counter(w for t in odd_texts() for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    assert dict(map(tuple, spelling.vocabulary(odd).collect())) == {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}


def aligned(text, a, b):
    """Ids, byte ends and groups of both tokenizers, token by token; None without tokens."""
    letters, raw = byte_letters(), (" " + (text or "")).encode()
    spell = lambda i: bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    sides = []
    for ids, of in ((a.encode(raw.decode(), add_special_tokens=False).ids, lambda i: bytes(letters[c] for c in a.id_to_token(i))), (b.encode(text or ""), spell)):
        tokens = [of(i) for i in ids]
        if not text or b"".join(tokens) != raw:
            return None
        sides.append((ids, list(accumulate(map(len, tokens)))))
    return sides


def test_alignment_equals_token_by_token(odd):
    a, b = Tokenizer.from_str(jobs.tokenizer_file()), sentencepiece.SentencePieceProcessor(model_proto=jobs.piece_model())
    a.encode_special_tokens = True
    counts, want = Counter(), {}
    for doc, text in enumerate(odd_texts()):
        sides = aligned(text, a, b)
        if sides is None:
            want[doc] = (0, 0, 0, [], "")
            continue
        (x, x_ends), (y, y_ends) = sides
        links, groups, i, j, held = [], [], 0, 0, ([], [])
        for end in sorted({*x_ends, *y_ends}):
            links.append((x[i], y[j]))
            if x_ends[i] == end:
                held[0].append(x[i])
                i += 1
            if y_ends[j] == end:
                held[1].append(y[j])
                j += 1
            if end == (x_ends[i - 1] if i else 0) == (y_ends[j - 1] if j else 0):
                groups.append("|".join(",".join(map(str, ids)) for ids in held))
                held = ([], [])
        counts.update(links)
        want[doc] = (len(x), len(y), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest())
    best = defaultdict(int)
    for (_, second), n in counts.items():
        best[second] = max(best[second], n)
    got = {r.doc_id: tuple(r)[1:] for r in token_spans.align_documents(odd, jobs.tokenizer_file(), jobs.piece_model()).collect()}
    assert got == {
        doc: (n_a, n_b, n_groups, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), digest)
        for doc, (n_a, n_b, n_groups, links, digest) in want.items()
    }


def blocks_of(texts, monkeypatch):
    """What one task makes of the texts, and the pieces of text it aligned, with repeats."""
    aligned_pieces, align_all = [], token_spans.Pair.align_all
    monkeypatch.setattr(token_spans.Pair, "align_all", lambda self, pieces: align_all(self, aligned_pieces.extend(pieces) or pieces))
    monkeypatch.setattr(token_spans, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    names = [c.split()[0] for c in token_spans.BLOCK_COLUMNS.format(doc="doc_id long").split(", ")]
    kinds = [pa.int64()] * 6 + [pa.string()] + [pa.binary()] * 3 + [pa.list_(pa.int64())] * 2
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    run = token_spans._align_blocks(jobs.tokenizer_file(), jobs.piece_model(), pa.schema(list(zip(names, kinds))))
    return pa.Table.from_batches(run(iter([batch]))).to_pydict(), aligned_pieces


def test_a_piece_is_aligned_once_in_all_blocks_of_a_task(monkeypatch):
    monkeypatch.setattr(token_spans, "BLOCK_CHARS", 1 << 19)
    text = " ".join(f"{i:x}" for i in range(140_000))  # made-up words
    blocks, pieces = blocks_of([text, text], monkeypatch)
    assert len(set(blocks["block"])) == 2 and len(pieces) == len(set(pieces)) == 140_000


def test_forgotten_pieces_are_aligned_anew(monkeypatch):
    monkeypatch.setattr(token_spans, "BLOCK_CHARS", 1)
    want, _ = blocks_of(odd_texts(), monkeypatch)
    monkeypatch.setattr(token_spans, "KNOWN_PIECES", 1)
    got, pieces = blocks_of(odd_texts(), monkeypatch)
    assert len(pieces) > len(set(pieces))
    assert all(got[c] == want[c] for c in ("doc_id", *token_spans.COUNTS, "groups_sha256", "pairs", "times"))


@pytest.mark.parametrize("job", [jobs.document_lines, jobs.token_alignment])
def test_empty_tables(spark, tmp_path, job):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    assert job(spark, str(tmp_path)).collect() == []


def test_empty_vocabulary(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.vocabulary(docs)).collect() == []
