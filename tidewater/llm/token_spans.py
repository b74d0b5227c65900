"""Alignment of two tokenizers: which tokens cover the same bytes, and which ids go together corpus-wide.

The first tokenizer is a byte-level BPE that reports spans in characters, the second a
sentencepiece BPE that reports spans in bytes. These spans are the first guess for where a token ends;
where they can't tell, since a character is shared by several tokens or spelt byte by byte, the
token's own bytes settle it.

Neither tokenizer joins a word to the space after it, so texts are cut before single spaces and each
different piece of a task is aligned once. The documents of a task are packed into blocks that list
their pairs of ids once; only these lists meet the counts of the corpus.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidewater.llm.links import settle
from tidewater.llm.pair_bpe import byte_letters

BLOCK_CHARS = 1 << 23
BATCH_PIECES = 1 << 14
KNOWN_PIECES = 1 << 19
SHIFT = 32
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
SINGLE_SPACE = r" (?<=\S )(?=\S)"


class Aligned(NamedTuple):
    """Pieces of text side by side: for each its numbers of tokens, groups and links and its groups as text, then a code per link of them all.

    A piece whose bytes a tokenizer doesn't keep has zeros.
    """

    sizes: np.ndarray
    groups: list[bytes]
    links: np.ndarray


def linked(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links between two tokenisations of the same bytes, from where their tokens end.

    Returns the end of the bytes each link stands for, its two tokens, and where both tokenizers end.
    """
    ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")  # two sorted runs, merged
    ends = ends[np.diff(ends, prepend=-1) > 0]
    a, b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
    return ends, a, b, ends[a_ends[a] == b_ends[b]]


class Pair:
    """Both tokenizers, from the content of their files. Special tokens in a text are ordinary text."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_proto=pieces)
        letters = byte_letters()
        vocab = self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (max(vocab.values()) + 1)
        for token, number in vocab.items():
            self.a_bytes[number] = bytes(letters.get(c, 0) for c in token)
        shown = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.spelt_out = np.array([self.b.is_byte(i) for i in range(len(shown))])
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(shown)]
        self.a_size, self.b_size = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        self.shown = np.array([f"{i}{mark}" for i in range(max(len(self.a_bytes), len(shown))) for mark in ",|;\n"], object)
        joins_words = any("▁" in p.lstrip("▁") for p in shown)
        self.cut = (lambda text: [text]) if joins_words else re.compile(SINGLE_SPACE).split

    def align(self, pieces: list[str]) -> Iterator[Aligned]:
        """Alignment of the pieces, in order, with a space before each.

        All pieces are encoded as one text. Where that text isn't kept, halves of it find the pieces at fault.
        """
        text = " ".join(pieces)
        data = (" " + text).encode()
        a, b = self.a.encode(" " + text, add_special_tokens=False), self.b.encode(text, return_type="proto").pieces
        a_ids, b_ids = a.ids, [p.id for p in b]
        if not data == b"".join([self.a_bytes[i] for i in a_ids]) == b"".join([self.b_bytes[i] for i in b_ids]):
            half = len(pieces) // 2
            if half:
                yield from self.align(pieces[:half])
                yield from self.align(pieces[half:])
            else:
                yield Aligned(np.zeros((1, len(COUNTS)), np.int64), [b""], np.empty(0, np.int64))
            return
        a_ids, b_ids = np.array(a_ids), np.array(b_ids)

        units = np.frombuffer(data, np.uint8)
        letters = np.append(np.flatnonzero(units & 0xC0 != 0x80), len(units))
        stops = letters[np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1)]
        spans = np.fromiter(chain.from_iterable(a.offsets), np.int64, 2 * len(a_ids)).reshape(-1, 2)
        parts_letter = np.append(spans[:-1, 1] > spans[1:, 0], False)
        a_ends = np.where(parts_letter, np.cumsum(self.a_size[a_ids]), letters[spans[:, 1]])
        b_ends = np.where(self.spelt_out[b_ids], np.cumsum(self.b_size[b_ids]), np.array([p.end for p in b]) + 1)

        ends, of_a, of_b, cuts = linked(a_ends, b_ends)
        upto = np.stack([np.searchsorted(x, stops, side="right") for x in (a_ends, b_ends, cuts, ends)], axis=1)
        group = np.concatenate([np.searchsorted(cuts, a_ends) * 2, np.searchsorted(cuts, b_ends) * 2 + 1])
        order = np.argsort(group, kind="stable")
        ids, group = np.concatenate([a_ids, b_ids])[order], group[order]
        marks = np.where(np.append(group[1:] == group[:-1], False), 0, 1 + group % 2)
        marks[upto[:, 0] + upto[:, 1] - 1] = 3
        groups = "".join(self.shown[4 * ids + marks].tolist()).encode().split(b"\n")[:-1]
        yield Aligned(np.diff(upto, axis=0, prepend=0), groups, a_ids[of_a] << SHIFT | b_ids[of_b])

    def align_all(self, pieces: list[str]) -> Iterator[Aligned]:
        """``align`` for any number of pieces. One with white space at an end would run into its neighbours and is encoded alone."""
        held: list[str] = []
        for piece in pieces:
            alone = piece != piece.strip()
            if held and (alone or len(held) == BATCH_PIECES):
                yield from self.align(held)
                held = []
            if alone:
                yield from self.align([piece])
            else:
                held.append(piece)
        if held:
            yield from self.align(held)


class Known:
    """Numbers and alignments of the pieces of text met so far."""

    def __init__(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.all = Aligned(np.empty((0, len(COUNTS)), np.int64), [], np.empty(0, np.int64))

    def numbered(self, pair: Pair, texts: list[str]) -> list[np.ndarray]:
        """The numbers of each text's pieces, new ones being aligned; none for a text that a tokenizer doesn't keep."""
        of_text = [np.fromiter(map(self.numbers.__getitem__, pair.cut(text)), np.int32) if text else np.empty(0, np.int32) for text in texts]
        new = list(pair.align_all(list(islice(self.numbers, len(self.all.groups), None))))
        self.all.groups.extend(chain.from_iterable(a.groups for a in new))
        self.all = Aligned(np.concatenate([self.all.sizes, *(a.sizes for a in new)]), self.all.groups, np.concatenate([self.all.links, *(a.links for a in new)]))
        broken = self.all.sizes[:, 0] == 0
        return [p[:0] if broken[p].any() else p for p in of_text]

    def links_of(self, pieces: np.ndarray) -> np.ndarray:
        """The links of the given pieces, one piece after the other."""
        sizes = self.all.sizes[:, 3]
        wanted = sizes[pieces]
        skipped = (np.cumsum(sizes) - sizes)[pieces] - (np.cumsum(wanted) - wanted)
        return self.all.links[np.arange(wanted.sum()) + np.repeat(skipped, wanted)]


def packed(values: np.ndarray) -> bytes:
    """32-bit numbers with their high bytes, which are mostly zero, side by side, so that they compress."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


BLOCK_COLUMNS = "block long, {doc}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pieces binary, links binary, stops binary, pairs array<long>, times array<long>"


def _align_blocks(byte_level: str, pieces: bytes, schema: pa.Schema):
    """Rows of documents with the sorted numbers of their pieces as differences; the first row of a block also has the links of each piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = Pair(byte_level, pieces)
        known = Known()
        first = TaskContext.get().partitionId() << SHIFT

        def block(number: int, ids: list, texts: list[str]) -> pa.RecordBatch:
            nonlocal known
            if len(known.numbers) > KNOWN_PIECES:
                known = Known()
            of_text = known.numbered(pair, texts)
            sizes, groups, _ = known.all
            used = np.bincount(np.concatenate([np.empty(0, np.int32), *of_text]), minlength=len(groups))
            here = np.flatnonzero(used)
            place = np.cumsum(used > 0) - 1
            n_links = sizes[here, 3]
            pairs, links = np.unique(known.links_of(here), return_inverse=True)
            times = np.bincount(links, np.repeat(used[here], n_links), len(pairs)).astype(np.int64)
            totals = np.array([sizes[p].sum(axis=0) for p in of_text]).reshape(-1, len(COUNTS))
            digests = [hashlib.sha256(b";".join([groups[i] for i in p.tolist()])).hexdigest() if len(p) else "" for p in of_text]
            once = lambda value: [value] + [None] * (len(ids) - 1)
            columns = [[first + number] * len(ids), ids, *totals.T, digests, [packed(np.diff(np.sort(place[p]), prepend=0)) for p in of_text]]
            columns += [once(packed(links)), once(packed(np.cumsum(n_links))), once(pairs), once(times)]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        number, size = 0, 0
        ids, texts = [], []
        for batch in batches:
            for doc, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc)
                texts.append(value.as_py() or "")
                size += len(texts[-1])
                if size >= BLOCK_CHARS:
                    yield block(number, ids, texts)
                    number, size, ids, texts = number + 1, 0, [], []
        if ids:
            yield block(number, ids, texts)

    return run


def _sum_counts(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Sums of the corpus-wide counts over the links of every document of a block."""
    head = next(row for row in docs.select(["links", "stops", "pairs"]).to_pylist() if row["pairs"] is not None)
    pairs = np.array(head["pairs"], np.int64)
    links, stops = unpacked(head["links"]), unpacked(head["stops"])
    at = np.searchsorted(pairs, counts["pair"].to_numpy())
    n, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
    n[at], best[at] = counts["n"].to_numpy(), counts["best"].to_numpy().astype(np.int64)
    totals = []
    for value in (best, n):
        upto = np.append(0, np.cumsum(value[links]))
        per_piece = np.diff(upto[np.append(0, stops).astype(np.int64)])
        totals.append([int(per_piece[np.cumsum(unpacked(p.as_py()))].sum()) for p in docs["pieces"]])
    kept = docs.select(["doc_id", *COUNTS])
    return kept.append_column("n_best", pa.array(totals[0], pa.int64())).append_column("count_sum", pa.array(totals[1], pa.int64())).append_column("groups_sha256", docs["groups_sha256"])


def align_documents(docs: DataFrame, byte_level: str, pieces: bytes, text_col: str = "text") -> DataFrame:
    """Tokens, groups and links of every row of ``docs`` under both tokenizers (the content of their files).

    A group is the shortest run of bytes that both tokenizers end at, a link a pair of tokens that share
    bytes. ``n_best`` counts the links whose pair of ids is the most frequent one of its second id in the
    whole corpus, ``count_sum`` sums the corpus-wide counts of all links. ``groups_sha256`` digests the
    groups' ids. Rows whose text is null, empty or not kept byte for byte by a tokenizer have zeros and
    an empty digest. Repeated rows count each time; columns other than doc_id and the text are not read.
    """
    doc = docs.schema["doc_id"]
    plain = docs.select("doc_id", F.col(text_col).alias("text"))
    layout = BLOCK_COLUMNS.format(doc=f"doc_id {doc.dataType.simpleString()}")
    fields = [pa.field(n, t) for n, t in (("block", pa.int64()), ("doc_id", _arrow_type(doc)), *((c, pa.int64()) for c in COUNTS), ("groups_sha256", pa.string()), ("pieces", pa.binary()), ("links", pa.binary()), ("stops", pa.binary()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())))]
    blocks = settle(plain.mapInArrow(_align_blocks(byte_level, pieces, pa.schema(fields)), layout), "blocks")
    listed = blocks.filter("pairs is not null").select("block", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("block", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    counts = settle(listed.groupBy("pair").agg(F.sum("times").alias("n")), "pairs")
    second = F.col("pair").bitwiseAND(F.lit((1 << SHIFT) - 1)).alias("second")
    # one row per id of the second vocabulary at most
    highest = F.broadcast(counts.groupBy(second).agg(F.max("n").alias("highest")))
    ranked = counts.withColumn("second", second).join(highest, "second").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    wanted = listed.select(F.col("block").alias("of_block"), "pair").join(ranked, "pair")
    out = StructType([doc, *(StructField(c, LongType()) for c in (*COUNTS, "n_best", "count_sum")), StructField("groups_sha256", StringType())])
    return blocks.groupBy("block").cogroup(wanted.groupBy("of_block")).applyInArrow(_sum_counts, out)


def _arrow_type(field: StructField) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(field.dataType)
