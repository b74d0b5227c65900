"""Quality filter: perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated modified Kneser-Ney 4-gram model over UTF-16 units, so every
script has its own letters and the model grows with the trusted text. Counts come from every
trusted text; the counts of each order are joined with those of their contexts, sharded by
context, to give discounted shares.

The model stays a table. Each task packs the documents it reads into compressed blocks; a block
lists the different n-grams of its texts once, joins them with the model and scores its texts
with what comes back.

A word that repeats the one before it starts with a unit of its own, so text
that says the same thing over and over is as surprising as it should be.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidewater.llm.links import numbered, settle

ORDER = 4
BITS = 16
SPACE, LINE = ord(" "), ord("\n")
REPEAT = 0xFFFF  # stands for no character
PIECE = 1 << 20
COUNTED_AT_ONCE = 1 << 22
BLOCK_BYTES = 1 << 22
ROW_BYTES = 64  # what a row counts for besides its text
LENGTHS = (0, 100, 400, 1500)
QUANTILE, SLACK = 0.995, 0.25
HELD_OUT = 5
LEAST_DISCOUNT = 0.1  # with none, unseen text would have no probability at all
PRIOR = 50
BROADCAST_IDS = 4_000_000


def grams(text: str) -> np.ndarray:
    """The text's n-grams, one per UTF-16 unit, as 64-bit numbers; the text starts as after line breaks."""
    units = np.frombuffer(text.encode("utf-16-le", "surrogatepass"), np.uint16)
    gap = (units == SPACE) | (units == LINE)
    starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    marked = units
    if len(starts) > 1:
        place = np.arange(len(units)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(units)]])))
        mixed = np.where(gap, 0, (units + np.uint64(1)) * (2 * place.astype(np.uint64) + 1) ** 2 * np.uint64(0x9E3779B97F4A7C15))
        words = np.add.reduceat(mixed, starts)
        marked = units.copy()
        marked[starts[1:][words[1:] == words[:-1]]] = REPEAT
    padded = np.concatenate([np.full(ORDER - 1, LINE, np.uint16), marked]).astype(np.uint64)
    out = padded[: len(units)]
    for n in range(1, ORDER):
        out = out << np.uint64(BITS) | padded[n : n + len(units)]
    return out


def _text_grams(texts: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """N-grams of each text, long ones taken in pieces."""
    for value in texts:
        text = value.as_py() or ""
        yield np.concatenate([np.empty(0, np.uint64), *(grams(text[at : at + PIECE]) for at in range(0, len(text), PIECE))])


def _last(found: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` units of each n-gram."""
    return found & np.uint64((1 << BITS * order) - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def tally() -> pa.RecordBatch:
        found, times = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["gram", "n"])

    held, size = [], 0
    for batch in batches:
        for found in _text_grams(batch["text"]):
            held.append(found)
            size += len(found)
            if size >= COUNTED_AT_ONCE:
                yield tally()
                held, size = [], 0
    if held:
        yield tally()


def count_grams(texts: DataFrame) -> DataFrame:
    """(gram, n) over all rows of ``texts``, summed per task before they are shuffled."""
    return texts.select("text").mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def fit(counts: DataFrame) -> DataFrame:
    """(order, gram, share, rest) from (gram, n) of the highest order.

    ``share`` is the discounted probability of the gram's last unit after the others, ``rest`` what
    is left to the lower order after the whole gram. Lower orders count the different units seen
    before a gram. Each order has discounts of its own for counts of one, two and more,
    from its counts of counts.
    """
    levels = {ORDER: settle(counts, "counts")}
    for order in range(ORDER - 1, 0, -1):
        levels[order] = levels[order + 1].groupBy(F.col("gram").bitwiseAND(F.lit((1 << BITS * order) - 1)).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    every = None
    for order, level in levels.items():
        tagged = level.select(F.lit(order).alias("order"), F.shiftrightunsigned("gram", BITS).alias("context"), "gram", "n")
        every = tagged if every is None else every.unionByName(tagged)
    every = settle(every, "grams")
    often = {r["order"]: [r[f"n{i}"] for i in range(1, 5)] for r in every.groupBy("order").agg(*[F.count_if(F.col("n") == i).alias(f"n{i}") for i in range(1, 5)]).collect()}
    discount = F.lit(0.5)
    for order, (n1, n2, n3, n4) in often.items():
        if min(n1, n2, n3) > 0:
            y = n1 / (n1 + 2 * n2)
            d = [min(max(i - (i + 1) * y * above / below, LEAST_DISCOUNT), float(i)) for i, (below, above) in enumerate(((n1, n2), (n2, n3), (n3, n4)), 1)]
            discount = F.when(F.col("order") == order, F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])).otherwise(discount)
    cut = every.withColumn("cut", discount)
    contexts = cut.groupBy("order", "context").agg(F.sum("n").alias("total"), F.sum("cut").alias("freed"))
    shares = cut.join(contexts, ["order", "context"]).select("order", "gram", ((F.col("n") - F.col("cut")) / F.col("total")).alias("share"), F.lit(None).cast("double").alias("rest"))
    rests = contexts.select((F.col("order") - 1).alias("order"), F.col("context").alias("gram"), F.lit(None).cast("double").alias("share"), (F.col("freed") / F.col("total")).alias("rest"))
    return settle(shares.unionByName(rests).groupBy("order", "gram").agg(F.max("share").alias("share"), F.max("rest").alias("rest")), "model")


def _pack(text: str):
    """Rows in blocks of about BLOCK_BYTES of ``text``, each one compressed value under a number drawn from its content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_table(pa.Table.from_batches(held).combine_chunks())
            rows = sink.getvalue().to_pybytes()
            return pa.RecordBatch.from_pydict({"block": pa.array([xxhash.xxh64_intdigest(rows) >> 1]), "rows": pa.array([rows], pa.binary())})

        held, size = [], 0
        for batch in batches:
            ends = size + np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64) + ROW_BYTES)
            start = 0
            for cut in [*np.flatnonzero(np.diff(ends // BLOCK_BYTES, prepend=0)).tolist(), len(batch)]:
                if cut > start:
                    held.append(batch.slice(start, cut - start))
                if cut < len(batch) and held:
                    yield block()
                    held = []
                start = cut
            size = int(ends[-1]) % BLOCK_BYTES if len(batch) else size
        if held:
            yield block()

    return run


def _unpack(blocks: pa.Table) -> pa.Table:
    return pa.concat_tables(pa.ipc.open_stream(rows.as_buffer()).read_all() for rows in blocks["rows"])


def _needed(text: str):
    """Every gram and context, of any order, that the texts of a block need from the model."""

    def run(blocks: pa.Table) -> pa.Table:
        found = np.unique(np.concatenate(list(_text_grams(_unpack(blocks)[text]))))
        keys = [np.zeros(1, np.uint64)]
        for order in range(1, ORDER + 1):
            contexts = _last(found, order + 1) >> np.uint64(BITS) if order < ORDER else found[:0]
            keys.append(np.unique(np.concatenate([_last(found, order), contexts])))
        order = np.repeat(np.arange(ORDER + 1, dtype=np.int32), list(map(len, keys)))
        block = np.full(len(order), blocks["block"][0].as_py())
        return pa.table({"block": block, "order": order, "gram": np.concatenate(keys).view(np.int64)})

    return run


def _log_probability(found: np.ndarray, model: pa.Table) -> np.ndarray:
    """Log probability of every n-gram's last unit, from the rows of the model that ``_needed`` asked for and that exist."""
    order, gram, share, rest = (model[c].to_numpy() for c in ("order", "gram", "share", "rest"))
    gram = gram.view(np.uint64)
    by = np.lexsort((gram, order))
    edge = np.searchsorted(order[by], np.arange(ORDER + 2))
    rows = [by[a:b] for a, b in zip(edge, edge[1:])]

    def of(values: np.ndarray, order: int, keys: np.ndarray, unseen: float) -> np.ndarray:
        known = rows[order]
        if not len(known):
            return np.full(len(keys), unseen)
        at = known[np.minimum(np.searchsorted(gram[known], keys), len(known) - 1)]
        return np.where(gram[at] == keys, values[at], unseen)

    p = np.full(len(found), 1 / (1 << BITS))
    for order in range(1, ORDER + 1):
        last = _last(found, order)
        p = of(share, order, last, 0.0) + of(rest, order - 1, last >> np.uint64(BITS), 1.0) * p
    return np.log(p)


def _score(columns: list[str], text: str):
    def run(blocks: pa.Table, model: pa.Table) -> pa.Table:
        table = _unpack(blocks)
        texts = list(_text_grams(table[text]))
        found, at = np.unique(np.concatenate(texts), return_inverse=True)
        sums = np.append(0, np.cumsum(_log_probability(found, model)[at]))
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        stop = np.cumsum(sizes)
        score = (sums[stop - sizes] - sums[stop]) / np.maximum(sizes, 1)
        return table.select(columns).append_column("score", pa.array(score, mask=sizes == 0))

    return run


def log_perplexity(docs: DataFrame, model: DataFrame, columns: list[str], text: str = "text") -> DataFrame:
    """``columns`` of ``docs`` plus ``score``: mean negative log probability per unit of ``text``; null for a null or empty one."""
    packed = docs.mapInArrow(_pack(text), "block long, rows binary").repartition("block")
    needed = packed.groupBy("block").applyInArrow(_needed(text), "block long, order int, gram long")
    slices = needed.join(model, ["order", "gram"]).select("block", "order", "gram", F.coalesce("share", F.lit(0.0)).alias("share"), F.coalesce("rest", F.lit(1.0)).alias("rest"))
    schema = StructType([*(docs.schema[c] for c in columns), StructField("score", DoubleType())])
    return packed.groupBy("block").cogroup(slices.groupBy("block")).applyInArrow(_score(columns, text), schema)


def _length_class(text: str) -> Column:
    size = F.char_length(F.coalesce(text, F.lit("")))
    return sum((F.when(size >= low, 1).otherwise(0) for low in LENGTHS[1:]), F.lit(0))


def _shrunk(own, n, general):
    """``own``, drawn from ``n`` texts, moved towards ``general`` as if that stood for PRIOR texts."""
    return (own * n + general * PRIOR) / (n + PRIOR)


class QualityFilter:
    """A model of trusted text and the perplexity each language allows at each length.

    ``trusted`` has the doc_id of every document to learn from. One in HELD_OUT of them is kept
    from the model and sets the bars: the QUANTILE of their language and length class, shrunk
    towards that of the length class, of all held-out texts and of all trusted texts in turn,
    plus SLACK in log perplexity. Only without any trusted text does every document with text pass.
    """

    def __init__(self, docs: DataFrame, trusted: DataFrame) -> None:
        self.docs = docs.select("doc_id", "lang", "text")
        known = settle(trusted.select("doc_id").filter("doc_id is not null").distinct(), "trusted")
        if known.count() <= BROADCAST_IDS:
            known = F.broadcast(known)  # else texts move to their ids
        held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
        self.model = fit(count_grams(self.docs.filter(~held_out).join(known, "doc_id", "left_semi")))
        scored = self._scored(self.docs.join(known, "doc_id", "left_semi"), ["doc_id", "lang"])
        usual = settle(scored.filter("score is not null").select("lang", "length", "score", held_out.alias("held_out")), "perplexity")
        high = F.percentile_approx("score", QUANTILE, 10_000).alias("high")
        apart = usual.filter("held_out")
        general = usual.agg(high).first()["high"]
        general = math.inf if general is None else general
        every = apart.agg(high, F.count(F.lit(1)).alias("n")).first()
        general = _shrunk(every["high"] or 0.0, every["n"], general)
        self.general = [general] * len(LENGTHS)
        for row in apart.groupBy("length").agg(high, F.count(F.lit(1)).alias("n")).collect():
            self.general[row["length"]] = _shrunk(row["high"], row["n"], general)
        self.bars = settle(apart.groupBy("lang", "length").agg(high, F.count(F.lit(1)).alias("n")), "bars")

    def _scored(self, docs: DataFrame, columns: list[str], text: str = "text") -> DataFrame:
        return log_perplexity(docs.withColumn("length", _length_class(text)), self.model, [*columns, "length"], text)

    def _judged(self, scored: DataFrame) -> DataFrame:
        own = self.bars.select(F.col("lang").alias("__lang"), F.col("length").alias("__length"), "high", "n")
        judged = scored.join(own, F.col("lang").eqNullSafe(F.col("__lang")) & (F.col("length") == F.col("__length")), "left")
        general = F.element_at(F.array(*map(F.lit, self.general)), F.col("length") + 1)
        bar = _shrunk(F.coalesce("high", F.lit(0.0)), F.coalesce("n", F.lit(0)), general) + SLACK
        return judged.withColumn("bar", bar).withColumn("kept", F.coalesce(F.col("score") <= bar, F.lit(False)))

    def verdicts(self) -> DataFrame:
        """(doc_id, lang, perplexity, highest_perplexity, kept) per document; without text there is no perplexity and the document goes."""
        scored = self._scored(self.docs, ["doc_id", "lang"])
        return self._judged(scored).select("doc_id", "lang", F.exp("score").alias("perplexity"), F.exp("bar").alias("highest_perplexity"), "kept")

    def keep(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` that pass, with all their columns, whatever their names."""
        plain, name = numbered(docs)
        scored = self._scored(plain.withColumn("lang", F.col(name["lang"])), [*plain.columns, "lang"], name["text"])
        return self._judged(scored).filter("kept").select(*plain.columns).toDF(*docs.columns)
