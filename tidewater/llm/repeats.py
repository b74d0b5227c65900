"""Removal of long passages that occur more than once anywhere in the corpus.

A byte goes when a string of ``length`` bytes that covers it also starts somewhere else.
Suffix arrays over the whole corpus would cost far more than they find, so text is narrowed
down first, without losing a match:

1. Every window of ``length`` bytes picks its smallest hashed ``GRAM`` as anchor. Equal windows
   pick the same one, so both ends of a match share an anchor and meet by its hash.
2. Anchors whose surroundings (all windows that can hold the anchor) are equal elsewhere are
   settled by that alone. This covers the inside of copied passages.
3. Where an anchor has different surroundings, one of each is kept if it shares a core with another:
   the windows that hold the anchor fall into ``CORES`` ranges, and those of a range have most of
   their bytes in common. The stretch of the shared ranges is cut from the text and dealt to a shard
   by anchor. Each shard sets aside stretches that are whole copies of each other but for one of each,
   builds a suffix array of the rest by Larsson-Sadakane refinement and takes
   common prefixes in Kasai's order; windows with a common prefix of ``length`` bytes are repeats.
4. An anchor with very many surroundings is split over shards. These publish the digests of their
   windows, dealt into buckets by digest, so equal windows meet however many texts share an anchor.
   Those that stand in several places are dealt again by text, where neighbours join into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.links import settle, whole_cells

LENGTH = 400
GRAM = 100
CORES = 4
PIECE = 1 << 20
SHARD_BYTES = 2_000_000
SPLIT_AT = 2000
MERGE_WINDOWS = 500_000
KEPT_BYTES = 16_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BREAK = b"\xff"  # never part of UTF-8 text


class Digests:
    """Digest of any slice of a byte string from one pass over it."""

    values = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)
    #: Powers of BASE and UNBASE, shared by all texts of a task and as long as the longest so far.
    power = back = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray) -> None:
        if len(self.power) <= len(data):
            for name, base in (("power", BASE), ("back", UNBASE)):
                factors = np.full(2 * len(data) + 1, base)
                factors[0] = 1
                setattr(type(self), name, np.multiply.accumulate(factors))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.power[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        x = (self.sums[stop] - self.sums[start]) * self.back[start]
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(32))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    blocks = -(-len(values) // width)
    full = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    full[: len(values)] = values
    square = full.reshape(blocks, width)
    ahead = np.minimum.accumulate(square, axis=1).ravel()
    behind = np.minimum.accumulate(square[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def find_anchors(data: np.ndarray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor digest, surroundings digest, start, size, anchor's distance from the start, digest of each core) piece by piece.

    A core that the text does not hold in full has the digest 0. Digests of cores are short: two that
    are equal by chance only add a stretch to compare. Each anchor comes once, also where the last
    windows of a piece and the first of the next pick the same one.
    """
    width = length - gram + 1
    step = core_step(length, gram)
    last = -1
    for at in range(0, len(data) - length + 1, PIECE):
        low = max(0, at - width + 1)
        part = data[low : at + PIECE + 2 * length]
        digest = Digests(part)
        first = at - low
        grams = np.arange(first, min(first + PIECE + width - 1, len(part) - gram + 1))
        keys = digest(grams, grams + gram)
        places = np.arange(len(grams), dtype=np.uint64)
        chosen = (_smallest((keys & ~np.uint64(0x1FFFFF)) | places, width) & np.uint64(0x1FFFFF)).astype(np.int64)
        chosen = chosen[np.diff(chosen, prepend=last - at) > 0]
        if not len(chosen):
            continue
        last = at + int(chosen[-1])
        where = grams[chosen]
        start, stop = np.maximum(where - width + 1, 0), np.minimum(where + length, len(part))
        around = digest(start, stop) * np.uint64(31) + (where - start).astype(np.uint64) * np.uint64(1009) + (stop - start).astype(np.uint64)
        cores = []
        for first_lead in range(0, width, step):
            head = where - first_lead
            tail = where - min(first_lead + step, width) + 1 + length
            whole = (head >= 0) & (tail <= len(part))
            core = digest(np.where(whole, head, 0), np.where(whole, tail, 0)) | np.uint64(1)
            cores.append(np.where(whole, core, np.uint64(0)).astype(np.uint32).view(np.int32))
        yield keys[chosen].view(np.int64), around.view(np.int64), start + low, stop - start, where - start, *cores


def core_step(length: int, gram: int) -> int:
    """How many distances of an anchor from the start of a window share a core."""
    return -(-(length - gram + 1) // CORES)


def _anchors(length: int, gram: int, n_cores: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for uid, text in zip(batch["uid"].to_pylist(), batch["data"]):
                for columns in find_anchors(np.frombuffer(text.as_buffer(), np.uint8), length, gram):
                    held.append((*columns, np.full(len(columns[0]), uid)))
                    size += len(columns[0])
                    if size > 200_000:
                        yield _batch(held)
                        held, size = [], 0
            if held:
                yield _batch(held)

    def _batch(held):
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], [*fields, "uid"])

    fields = ["anchor", "around", "start", "size", "lead", *[f"core{n}" for n in range(n_cores)]]
    return run


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Suffix array of ``data``.

    Starts from eight bytes and doubles: suffixes that are still tied are sorted by the rank of the
    suffix that follows the known prefix. Suffixes that have found their place are left alone.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : i + n]
    order = np.argsort(key)
    rank = np.full(n + 1, -1)
    slots, tied, known = np.arange(n), key[order], 8
    while True:
        first = np.flatnonzero(np.concatenate([[True], tied[1:] != tied[:-1]]))
        sizes = np.diff(np.append(first, len(slots)))
        rank[order[slots]] = np.repeat(slots[first], sizes)
        slots = slots[np.repeat(sizes > 1, sizes)]
        if not len(slots):
            return order
        suffixes = order[slots]
        tied = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + known, n)] + 1
        by = np.argsort(tied)
        order[slots], tied = suffixes[by], tied[by]
        known *= 2


def shares_prefix(data: np.ndarray, order: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """For the windows of all slices: does the suffix share ``length`` bytes with the one before it in ``order``?

    Goes through the slices from front to back, all at once: a suffix shares at least one byte less
    than the one that starts before it.
    """
    before = np.full(len(order), -1)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    shared = np.zeros(len(data), bool)
    common = np.zeros(len(starts), np.int64)
    for step in range(int(sizes.max(initial=0)) - length + 1):
        live = np.flatnonzero(step <= sizes - length)
        here = starts[live] + step
        other = before[here]
        has = other >= 0
        live, here, other = live[has], here[has], other[has]
        common[live] = np.maximum(common[live] - 1, 0)
        open_ = np.flatnonzero(common[live] < length)
        while len(open_):
            at = common[live[open_]]
            same = words[here[open_] + at] == words[other[open_] + at]
            run = np.where(same.all(1), 8, same.argmin(1))
            common[live[open_]] = at + run
            open_ = open_[(run == 8) & (at + 8 < length)]
        shared[here] = common[live] >= length
    return shared


def _in_several_places(digest: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items have a digest that another place has too, and the first item of each digest."""
    order = np.argsort(digest)
    ranked = digest[order]
    head = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    several = np.minimum.reduceat(place[order], head) != np.maximum.reduceat(place[order], head)
    out = np.zeros(len(digest), bool)
    out[order] = np.repeat(several, np.diff(np.append(head, len(order))))
    return out, order[head]


def whole_copies(uid: np.ndarray, start: np.ndarray, parts: list[bytes], length: int) -> tuple[list[np.ndarray], tuple]:
    """Spans (uid, start, stop) of stretches with a copy elsewhere, and one (uid, start, part) of each stretch.

    Each part is first cut to the stretch from its first to its last window whose digest another place
    has as well; parts without one are done. What several copies of a passage share is then mostly
    the same stretch, and one of them is enough to find other matches.
    """
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    at = np.cumsum(sizes) - sizes
    digest = Digests(np.frombuffer(b"".join(parts), np.uint8))
    windows = np.maximum(sizes - length + 1, 0)
    part = np.repeat(np.arange(len(parts)), windows)
    offset = np.arange(len(part)) - np.repeat(np.cumsum(windows) - windows, windows)
    none = np.empty(0, np.int64)
    if not len(part):
        return [none] * 3, (none, none, [])
    text = np.unique(uid, return_inverse=True)[1] << 40
    twice, _ = _in_several_places(digest(at[part] + offset, at[part] + offset + length), text[part] + start[part] + offset)
    part, offset = part[twice], offset[twice]
    if not len(part):
        return [none] * 3, (none, none, [])
    edge = np.flatnonzero(np.diff(part)) + 1
    first, last = np.append(0, edge), np.append(edge, len(part)) - 1
    part, low, high = part[first], offset[first], offset[last] + length
    stretch = digest(at[part] + low, at[part] + high) * np.uint64(31) + (high - low).astype(np.uint64)
    copied, one = _in_several_places(stretch, text[part] + start[part] + low)
    spans = [uid[part[copied]], (start[part] + low)[copied], (start[part] + high)[copied]]
    return spans, (uid[part[one]], (start[part] + low)[one], [parts[p][a:b] for p, a, b in zip(part[one], low[one], high[one])])


FOUND = "uid long, start long, stop long, bucket long, windows binary"
WINDOW = np.dtype([("uid", np.int64), ("start", np.int64), ("digest", np.int64), ("done", bool)])


def _found(spans, bucket=(), windows=()) -> pa.RecordBatch:
    """Settled spans without a bucket, then packed windows for the other shards."""
    n, m = len(spans[0]), len(windows)
    columns = [pa.concat_arrays([pa.array(c, pa.int64()), pa.nulls(m, pa.int64())]) for c in spans]
    columns.append(pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(bucket, pa.int64())]))
    return pa.RecordBatch.from_arrays([*columns, pa.array([None] * n + list(windows), pa.binary())], ["uid", "start", "stop", "bucket", "windows"])


def _dealt(windows: np.ndarray, by: str, buckets: int) -> tuple[np.ndarray, list[bytes]]:
    """The buckets that ``windows`` fall into by the field ``by``, and the packed windows of each."""
    bucket = windows[by] % buckets
    order = np.argsort(bucket)
    head = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    return bucket[order][head], [part.tobytes() for part in np.split(windows[order], head)[1:]]


def _unpacked(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["windows"].to_pylist()), WINDOW)


def _shard(held: list[pa.Table], length: int, buckets: int) -> pa.RecordBatch:
    table = pa.concat_tables(held)
    uid, start, split = (table[c].to_numpy() for c in ("uid", "start", "blocks"))
    parts = [p.as_py() for p in table["part"]]
    copies = [np.empty(0, np.int64)] * 3
    if split.max() == 1:  # the windows of split anchors are published, so their parts stay whole
        copies, (uid, start, parts) = whole_copies(uid, start, parts, length)
        split = np.ones(len(parts), np.int64)
        if not parts:
            return _found(copies)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    at = np.cumsum(sizes + 1) - sizes - 1
    data = np.frombuffer(BREAK.join(parts) + BREAK, np.uint8)
    order = suffix_order(data)
    shared = shares_prefix(data, order, at, sizes, length)
    part = np.repeat(np.arange(len(parts)), sizes + 1)
    offset = np.arange(len(data)) - at[part]
    window = offset <= (sizes - length)[part]
    text = np.unique(uid, return_inverse=True)[1]
    place = (text[part] << 40) + start[part] + offset
    kept = order[window[order]]
    head = np.flatnonzero(~shared[kept])
    runs = np.diff(np.append(head, len(kept)))
    repeated = np.zeros(len(data), bool)
    if len(kept):
        several = np.minimum.reduceat(place[kept], head) != np.maximum.reduceat(place[kept], head)
        repeated[kept] = np.repeat(several, runs)
    edge = np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8))
    begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    spans = (uid[part[begin]], start[part[begin]] + offset[begin], start[part[begin]] + offset[end - 1] + length)
    lone = kept[head] if len(kept) else kept
    lone = lone[split[part[lone]] > 1]
    spans = [np.concatenate(c) for c in zip(copies, spans)]
    if not len(lone):
        return _found(spans)
    windows = np.empty(len(lone), WINDOW)
    windows["uid"], windows["start"] = uid[part[lone]], start[part[lone]] + offset[lone]
    windows["digest"], windows["done"] = Digests(data)(lone, lone + length).view(np.int64), repeated[lone]
    return _found(spans, *_dealt(windows, "digest", buckets))


def _shards(length: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for table, group in whole_cells(batches, ["anchor", "block"]):
            for rows in np.split(np.arange(len(group)), np.flatnonzero(np.diff(group)) + 1):
                held.append(table.slice(rows[0], len(rows)))
                size += held[-1]["part"].combine_chunks().nbytes
                if size >= SHARD_BYTES:
                    yield _shard(held, length, buckets)
                    held, size = [], 0
        if held:
            yield _shard(held, length, buckets)

    return run


def _merge(buckets: int):
    """Windows their own shard has not settled whose digest another place has as well, dealt by text."""

    def run(table: pa.Table) -> pa.Table:
        windows = _unpacked(table)
        text = np.unique(windows["uid"], return_inverse=True)[1] << 40
        twice, _ = _in_several_places(windows["digest"], text + windows["start"])
        bucket, packed = _dealt(windows[twice & ~windows["done"]], "uid", buckets)
        return pa.table({"bucket": pa.array(bucket, pa.int64()), "windows": pa.array(packed, pa.binary())})

    return run


def _joined(length: int):
    """Spans of neighbouring windows."""

    def run(table: pa.Table) -> pa.Table:
        windows = _unpacked(table)
        order = np.lexsort((windows["start"], windows["uid"]))
        uid, start = windows["uid"][order], windows["start"][order]
        apart = np.flatnonzero((uid[1:] != uid[:-1]) | (start[1:] > start[:-1] + length))
        head, last = np.append(0, apart + 1)[: len(uid)], np.append(apart, len(uid) - 1)[: len(uid)]
        return pa.table({"uid": uid[head], "start": start[head], "stop": start[last] + length})

    return run


def repeated_spans(texts: DataFrame, length: int = LENGTH, gram: int = GRAM, split_at: int = SPLIT_AT) -> DataFrame:
    """(uid, start, stop) byte spans that cover every repeat in ``texts`` (uid, data); spans may overlap."""
    step = core_step(length, gram)
    cores = [f"core{n}" for n in range(-(-(length - gram + 1) // step))]
    schema = f"anchor long, around long, start long, size long, lead long, {', '.join(f'{c} int' for c in cores)}, uid long"
    found = settle(texts.mapInArrow(_anchors(length, gram, len(cores)), schema), "anchors")
    # Most anchors stand in one place only; they are dropped by their keys before whole rows are grouped.
    several = settle(found.groupBy("anchor").count().filter("count > 1").select("anchor"), "several")
    met = settle(found.join(several, "anchor", "left_semi"), "met")
    # One row of each surroundings; copies are merged before anything meets by anchor alone.
    one = [F.first(c).alias(c) for c in ("start", "size", "lead", *cores, "uid")]
    kinds = settle(met.groupBy("anchor", "around").agg(F.count(F.lit(1)).alias("count"), *one), "surroundings")
    known = met.join(kinds.filter("count > 1").select("anchor", "around"), ["anchor", "around"], "left_semi").filter(F.col("size") >= length)
    spans = known.select("uid", "start", (F.col("start") + F.col("size")).alias("stop"))
    mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1").select("anchor")
    one_each = settle(kinds.drop("count").join(mixed, "anchor", "left_semi"), "mixed")
    each = one_each.select("anchor", "around", F.posexplode(F.array(*cores)).alias("range", "core")).filter("core != 0")
    common = each.groupBy("range", "core").count().filter("count > 1").select("range", "core")
    ranges = each.join(common, ["range", "core"], "left_semi").groupBy("anchor", "around").agg(F.min("range").alias("low"), F.max("range").alias("high"))
    varied = one_each.join(ranges, ["anchor", "around"])
    # From the earliest window of the last shared range to the latest of the first one.
    place = F.col("start") + F.col("lead")
    begin = F.greatest(F.col("start"), place - F.least((F.col("high") + 1) * step, F.lit(length - gram + 1)) + 1)
    end = F.least(F.col("start") + F.col("size"), place - F.col("low") * step + length)
    blocks = F.ceil(F.col("kinds") / split_at).cast("int")
    crowds = varied.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"))
    wanted = varied.join(crowds, "anchor").select("anchor", "around", "uid", begin.alias("start"), (end - begin).alias("size"), blocks.alias("blocks")).withColumn("block", F.pmod("around", "blocks").cast("int"))
    cuts = wanted.groupBy("uid").agg(F.collect_list(F.struct("anchor", "start", "size", "blocks", "block")).alias("cuts"))
    parts = texts.join(cuts, "uid").select("uid", "data", F.explode("cuts").alias("c")).select("uid", "c.anchor", "c.start", "c.blocks", "c.block", F.substring("data", F.col("c.start").cast("int") + 1, F.col("c.size").cast("int")).alias("part"))
    dealt = parts.repartition("anchor", "block").sortWithinPartitions("anchor", "block")
    crowded = one_each.groupBy("anchor").count().filter(F.col("count") > split_at).agg(F.sum("count")).first()[0] or 0
    buckets = crowded * (length - gram + 1) // MERGE_WINDOWS + 1
    sorted_ = settle(dealt.mapInArrow(_shards(length, buckets), FOUND), "shards")
    open_ = sorted_.filter("bucket is not null").select("bucket", "windows")
    twice = open_.groupBy("bucket").applyInArrow(_merge(buckets), "bucket long, windows binary")
    merged = twice.groupBy("bucket").applyInArrow(_joined(length), "uid long, start long, stop long")
    return spans.unionByName(sorted_.filter("bucket is null").drop("bucket", "windows")).unionByName(merged)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def _batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), spans_type))], ["doc_id", "kept", "removed"])

    for batch in batches:
        rows, size = [], 0
        for uid, data, spans in zip(batch["id"].to_pylist(), batch["data"], batch["spans"]):
            data = memoryview(data.as_buffer())
            removed = []
            for start, stop in sorted((s["start"], s["stop"]) for s in spans.as_py() or ()):
                if removed and start <= removed[-1]["stop"]:
                    removed[-1]["stop"] = max(removed[-1]["stop"], stop)
                else:
                    removed.append({"start": start, "stop": stop})
            begins, ends = [0, *(s["stop"] for s in removed)], [*(s["start"] for s in removed), len(data)]
            rows.append((uid, b"".join(data[a:b] for a, b in zip(begins, ends)), removed))
            size += len(rows[-1][1])
            if size > KEPT_BYTES:
                yield _batch(rows)
                rows, size = [], 0
        if rows:
            yield _batch(rows)


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, split_at: int = SPLIT_AT) -> DataFrame:
    """(doc_id, kept, removed) per row of ``docs`` (doc_id, text): the bytes that are left and the (start, stop) spans that went.

    Matches never run over the end of a text. A null text is empty. Repeated rows repeat each
    other, so each loses its text if it is long enough. A span may begin or end inside a character.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("doc_id", "text").alias("uid"), data.alias("data"))
    long_enough = texts.filter(F.octet_length("data") >= length).select("uid", "data")
    spans = repeated_spans(long_enough, length, gram, split_at).groupBy("uid").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    found = texts.join(spans, "uid", "left").select("id", "data", "spans")
    return found.mapInArrow(_without, "doc_id long, kept binary, removed array<struct<start: long, stop: long>>")


def removal_columns() -> list[Column]:
    """Sizes and digest of what ``remove_repeats`` did to each text."""
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])
    return [
        F.col("doc_id"),
        (F.octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    ]


def kept_text() -> Column:
    """What ``remove_repeats`` left of each text; the rest of a character cut in two becomes U+FFFD."""
    return F.make_valid_utf8(F.col("kept").cast("string"))


def removal_report(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, split_at: int = SPLIT_AT) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) per row of ``docs`` (doc_id, text)."""
    return remove_repeats(docs, length, gram, split_at).select(*removal_columns())
