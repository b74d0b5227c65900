"""Spelling variants: frequent words one edit apart, and the form each rare one stands for.

Near words share their first or their last half, so the vocabulary is dealt into sorted lists of
words with an equal half (the last half as the first one of the reversed word). Each list is
compared with its own words by edit matrices of which only the diagonal and its neighbours
matter. Words with a common prefix share the rows of the matrix up to its end, so a row is
worked out once per prefix and not per word, and where a prefix is more than one edit away all
words behind it are skipped.

Rows with a null or empty text have no words. Other columns are not read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.links import deal_cells, settle, whole_cells

LETTERS = "a-zÀ-ÿ"
MIN_LETTERS, MIN_COUNT = 5, 3
FORM_RATIO = 2
LIST_WORDS = 1 << 14
QUERIES = 1 << 14
HELD_WORDS = 1 << 18


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each task with how often it met them, handed on whenever many have gathered."""
    runs = re.compile(f"[{LETTERS}]{{{MIN_LETTERS},}}")
    table = lambda counts: pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
    counts: Counter[str] = Counter()
    for batch in batches:
        for value in batch["text"]:
            # lower() of bytes changes A-Z only
            counts.update(runs.findall((value.as_py() or "").encode().lower().decode()))
            if len(counts) >= HELD_WORDS:
                yield table(counts)
                counts = Counter()
    yield table(counts)


def vocabulary(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): runs of Latin letters, A-Z lower-cased, that are long and frequent enough."""
    counted = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(_count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)


class SortedWords:
    """Words in code-point order within their lists, with the prefix each shares with the one before it."""

    def __init__(self, words: list[str], run: np.ndarray) -> None:
        self.size = np.fromiter(map(len, words), np.int64, len(words))
        self.start = np.cumsum(self.size) - self.size
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        shared = np.where(run[1:] == run[:-1], 0, -1)
        still = np.flatnonzero(shared == 0)
        depth = 0
        while len(still):
            still = still[(self.size[still] > depth) & (self.size[still + 1] > depth)]
            still = still[self.letters[self.start[still] + depth] == self.letters[self.start[still + 1] + depth]]
            depth += 1
            shared[still] = depth
        shared = np.append(-1, shared)
        order = np.argsort(shared, kind="stable")
        edges = np.searchsorted(shared[order], np.arange(shared.max() + 2))
        self.turns = [order[a:b] for a, b in zip(edges, edges[1:])]

    def letter(self, word: np.ndarray, at: int) -> np.ndarray:
        """The words' letters at a place, 0 where a word has none."""
        if at < 0:
            return np.zeros(len(word), np.uint32)
        inside = self.size[word] > at
        return np.where(inside, self.letters[np.where(inside, self.start[word] + at, 0)], 0)

    def split(self, low: np.ndarray, high: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ranges of words that share ``depth`` letters, cut where the next letter changes; with the range each part came from."""
        turns = self.turns[depth] if depth < len(self.turns) else np.empty(0, np.int64)
        first, last = np.searchsorted(turns, low + 1), np.searchsorted(turns, high)
        parts = last - first + 1
        of = np.repeat(np.arange(len(low)), parts)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
        padded = np.append(turns, 0)
        at = first[of] + nth
        return of, np.where(nth == 0, low[of], padded[at - 1]), np.where(nth == parts[of] - 1, high[of], padded[np.minimum(at, len(turns))])


def one_edit_apart(words: SortedWords, query: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, word) exactly one edit apart, for each query among the words low to high of its list.

    A range carries three cells of its matrix row: the edits from its prefix of ``depth`` letters to
    the query's first ``depth`` - 1, ``depth`` and ``depth`` + 1 letters.
    """
    found = [np.empty((2, 0), np.int64)]
    row = np.repeat(np.array([[2], [0], [1]], np.int8), len(query), axis=1)
    depth = 0
    while len(query):
        of, low, high = words.split(low, high, depth)
        query, row = query[of], row[:, of]
        letter = words.letter(low, depth)
        miss = [words.letter(query, depth + shift) != letter for shift in (-1, 0, 1)]
        left = np.minimum(row[0] + miss[0], row[1] + 1)
        middle = np.minimum(np.minimum(row[1] + miss[1], row[2] + 1), left + 1)
        right = np.minimum(row[2] + miss[2], middle + 1)
        row = np.minimum(np.stack([left, middle, right]), 2).astype(np.int8)
        depth += 1
        ahead = words.size[query] - depth
        near = (np.abs(ahead) <= 1) & (words.size[low] == depth)
        at = np.flatnonzero(near)
        at = at[row[ahead[at] + 1, at] == 1]
        found.append(np.stack([query[at], low[at]]))
        low = low + (words.size[low] == depth)
        row[2][ahead < 1] = 2
        row[1][ahead < 0] = 2
        go = (low < high) & (row.min(axis=0) <= 1)
        query, low, high, row = query[go], low[go], high[go], row[:, go]
    return tuple(np.concatenate(found, axis=1))


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, near, near_n) for the near words of each list, both ways round."""
    for table, run in whole_cells(batches, ["list", "lo", "hi"]):
        order = pc.sort_indices(table.select(["spelt"]).append_column("run", pa.array(run)), [("run", "ascending"), ("spelt", "ascending")]).to_numpy()
        table, run = table.take(order), run[order]
        spelt = table["spelt"].to_pylist()
        words = SortedWords(spelt, run)
        longest, backward, n, own, lo, hi = (table[c].to_numpy() for c in ("longest", "backward", "n", "own", "lo", "hi"))
        queries = np.flatnonzero(words.size == longest)
        for at in range(0, len(queries), QUERIES):
            query = queries[at : at + QUERIES]
            a, b = one_edit_apart(words, query, np.searchsorted(run, run[query]), np.searchsorted(run, run[query], side="right"))
            once = (longest[a] == longest[b]) & (backward[a] == backward[b]) & ((own[a] != own[b]) | (lo[a] == hi[a]))
            rows = []
            for i, j in zip(a[once].tolist(), b[once].tolist()):
                back, half = backward[i], longest[i] // 2
                one, other = (spelt[i][::-1], spelt[j][::-1]) if back else (spelt[i], spelt[j])
                if back and one[:half] == other[:half]:
                    continue  # the list of their first half has them
                rows.append((one, other, n[j]))
                if len(one) != len(other):
                    rows.append((other, one, n[i]))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["word", "near", "near_n"])


def near_words(words: DataFrame, list_words: int = LIST_WORDS) -> DataFrame:
    """(word, near, near_n) for all words of ``words`` (word, n) that differ by one inserted, deleted or replaced letter.

    A list is set by the longest length of its pairs, which a word has or misses by one, and
    by a half of that length. Lists of more than ``list_words`` words are cut into blocks that
    meet pair by pair.
    """
    size = F.char_length("word")
    sides = [
        F.struct(F.lit(back).alias("backward"), longest.alias("longest"), (F.reverse("word") if back else F.col("word")).alias("spelt"), (longest - F.floor(longest / 2) if back else F.floor(longest / 2)).cast("int").alias("half"))
        for back in (False, True)
        for longest in (size, size + 1)
    ]
    spread = words.select("n", F.explode(F.array(*sides)).alias("s")).select("n", "s.*")
    listed = spread.withColumn("list", F.xxhash64("backward", "longest", F.substring(F.col("spelt"), F.lit(1), F.col("half")))).drop("half")
    return deal_cells(listed, ["list"], "spelt", list_words).mapInArrow(_near, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word of ``forms`` (word, form), following forms to the end.

    Each round doubles the steps taken. A form is more frequent than its word by a factor, so
    chains are as short as the logarithm of the highest count.
    """
    chain = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = chain.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = settle(chain.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        chain = stepped.select("word", "root")
        if not stepped.filter("moved").take(1):
            return chain


def spelling_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``words`` (word, n), which must not repeat.

    ``n_near`` counts the words one edit away. ``form`` is the most frequent of them (of equal
    ones the first in code-point order) if it occurs at least FORM_RATIO times as often, else null;
    ``root`` is what following forms from word to word ends at, the word itself without one.
    """
    words = settle(words, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    follows = -F.col("best.n") >= F.col("n") * FORM_RATIO
    known = words.join(near, "word", "left").select(
        "word",
        F.when(follows, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(follows, -F.col("best.n")).alias("form_n"),
    )
    known = settle(known, "variants")
    roots = _roots(known.filter("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
