"""Byte-pair encoding over a partition's vocabulary with a pair occurrence index.

The distinct words of a slice of texts are laid out as one array of symbols. An
index maps each mergeable pair to all its positions. Pairs are then merged in
ascending rank, each at all its positions at once, and only the lists of the pairs
next to a merge change. A word that occurs a million times is merged once.

Tokenizer files in the JSON format of byte-level BPE are read; token ids are packed as
little-endian unsigned 32-bit integers, the form training shards are stored in.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SLICE_CHARS = 3_000_000
NONE = -1


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Vocabulary:
    """Token bytes, merge ranks and added tokens of a byte-level BPE file."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        letters = byte_letters()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t[flag] for t in spec["added_tokens"] for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that match by their surroundings are not supported")
        size = max([*vocab.values(), *self.added.values()]) + 1
        self.texts = [b""] * size
        for token, number in vocab.items():
            self.texts[number] = token.encode() if token in self.added else bytes(letters[c] for c in token)
        for token, number in self.added.items():
            self.texts[number] = token.encode()
        self.of_byte = np.zeros(256, np.int32)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocab[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.size = size
        keys = np.array([vocab[a] * size + vocab[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, or NONE."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], NONE)


def _apart(starts: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of sorted positions of a pair of equal symbols, those left when no two share a symbol, from the left."""
    kept, taken = [], NONE
    for start, end in zip(starts.tolist(), after[starts].tolist()):
        if start != taken:
            kept.append(start)
            taken = end
    return np.array(kept, np.int64)


def merge_words(words: list[bytes], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all words in a row, and how many each word has.

    Ranks ascend because a merge only makes pairs of a token that ranks later.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    symbol = vocab.of_byte[np.frombuffer(b"".join(words), np.uint8)]
    n = len(symbol)
    if not n:
        return symbol, sizes
    word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
    inside = word[1:] == word[:-1]
    after[:-1][~inside] = before[1:][~inside] = after[-1] = NONE
    rank = np.full(n, NONE, np.int32)
    rank[:-1][inside] = vocab.ranks(symbol[:-1][inside], symbol[1:][inside])
    index: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def enter(positions: np.ndarray) -> None:
        ranks = rank[positions]
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        for value, group in zip(ranks[np.concatenate([[0], cuts])].tolist(), np.split(positions, cuts)):
            if value in index:
                index[value].append(group)
            else:
                index[value] = [group]
                heapq.heappush(active, value)

    first = np.flatnonzero(rank != NONE)
    if len(first):
        enter(first)
    alive = np.ones(n, bool)
    while active:
        now = heapq.heappop(active)
        lists = index.pop(now)
        at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
        at = at[rank[at] == now]
        if not len(at):
            continue
        if symbol[at[0]] == symbol[after[at[0]]]:
            at = _apart(np.sort(at), after)
        gone = after[at]
        symbol[at] = vocab.merged[now]
        alive[gone] = False
        rank[gone] = NONE
        after[at] = after[gone]
        follows = at[after[at] != NONE]
        before[after[follows]] = follows
        rank[at] = NONE
        leads = before[at]
        changed = np.unique(np.concatenate([follows, leads[leads != NONE]]))
        changed = changed[alive[changed]]
        if len(changed):
            rank[changed] = vocab.ranks(symbol[changed], symbol[after[changed]])
            changed = changed[rank[changed] != NONE]
            if len(changed):
                enter(changed)
    return symbol[alive], np.bincount(word[alive], minlength=len(words))


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Slices values[start : start + size], joined."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def _chunks(text: str, find) -> list:
    """``text`` in pieces that tokenise alike wherever they stand.

    No word runs on into a space, so text can be cut before every single space; such
    pieces come without it. Pieces that have no space before them are one-tuples. Where
    spaces touch, white space groups by what follows and the words themselves are taken.
    """
    if "  " in text or text[-1] == " ":
        return [(word,) for word in find(text)]
    pieces: list = text.split(" ")
    pieces[0] = (pieces[0],)
    return pieces


def encode_texts(texts: list[str | None], vocab: Vocabulary) -> list[bytes]:
    """Packed token ids of each text; a null text has none."""
    number = defaultdict(count().__next__)
    find = regex.compile(WORDS).findall
    of_text = []
    for text in texts:
        chunks: list = []
        if text and any(token in text for token in vocab.added):
            for part in filter(None, vocab.split.split(text)):
                chunks += [vocab.added[part]] if part in vocab.added else _chunks(part, find)
        elif text:
            chunks = _chunks(text, find)
        of_text.append(np.fromiter(map(number.__getitem__, chunks), np.int32, len(chunks)))
    words: list[bytes] = []
    last = np.zeros(len(number) + 1, np.int64)
    special = []
    for at, chunk in enumerate(number):
        if isinstance(chunk, int):
            special.append((at, chunk))
        else:
            words += [w.encode() for w in find(chunk[0] if isinstance(chunk, tuple) else " " + chunk)]
        last[at + 1] = len(words)
    tokens, per_word = merge_words(words, vocab)
    ends = np.concatenate([[0], np.cumsum(per_word)])[last]
    starts, sizes = ends[:-1].copy(), np.diff(ends)
    for spot, (at, _) in enumerate(special):
        starts[at], sizes[at] = len(tokens) + spot, 1
    tokens = np.concatenate([tokens, np.array([token for _, token in special], tokens.dtype)]).astype("<u4")
    return [_gather(tokens, starts[chunks], sizes[chunks]).tobytes() for chunks in of_text]


def encode(text: Column, tokenizer: str) -> Column:
    """Packed token ids of a text column. ``tokenizer`` is the content of the tokenizer's JSON file."""

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = Vocabulary(tokenizer)
        for batch in batches:
            out: list[bytes] = []
            held: list[str | None] = []
            size = 0
            for text in batch:
                held.append(text.as_py())
                size += len(held[-1] or "")
                if size >= SLICE_CHARS:
                    out += encode_texts(held, vocab)
                    held, size = [], 0
            yield pa.array(out + encode_texts(held, vocab), pa.binary())

    return run(text)


def decode(tokens: Column, tokenizer: str) -> Column:
    """Text of packed token ids, added tokens included."""

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = Vocabulary(tokenizer)
        data = np.frombuffer(b"".join(vocab.texts), np.uint8)
        sizes = np.fromiter(map(len, vocab.texts), np.int64, vocab.size)
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            ids = (np.frombuffer(packed.as_py() or b"", "<u4") for packed in batch)
            yield pa.array([_gather(data, starts[i], sizes[i]).tobytes().decode(errors="replace") for i in ids], pa.string())

    return run(tokens)
