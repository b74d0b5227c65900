"""Secrets in text: named patterns plus a battery of randomness tests, all in Spark expressions.

Three patterns give the base findings. The battery adds strings no pattern
names: long tokens of letters and digits whose symbols look drawn at random from the
smallest encoding that holds them. Each candidate is tested for

* uniform use of the alphabet (chi-squared),
* the number of runs above and below the alphabet's middle,
* correlation of neighbouring symbols,

and the three p-values are joined by Fisher's method. A low value means "not
random". How low is low is settled over the whole input, for each encoding and
length class of its own, by a step-up rule that bounds the share of random strings
among those dismissed; short strings, on which the tests have less power, thus
never set the bar for long ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.links import numbered

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: A whole run is taken or dropped at once, so the length can stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "random")
ASSIGN_VALUE = 12

CANDIDATE = r"\b[A-Za-z0-9+/_-]{20,}"
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings from the smallest alphabet up; a candidate takes the first that holds it.
ENCODINGS = (
    ("hex_lower", DIGITS + "abcdef"),
    ("hex_upper", DIGITS + "ABCDEF"),
    ("base32", UPPER + "234567"),
    ("base36_lower", DIGITS + LOWER),
    ("base36_upper", DIGITS + UPPER),
    ("base62", DIGITS + UPPER + LOWER),
    ("base64", UPPER + LOWER + DIGITS + "+/"),
    ("base64_url", UPPER + LOWER + DIGITS + "-_"),
)
#: How a run that no encoding holds can be read: without any separator, as base64 or as base64_url.
READINGS = (r"[A-Za-z0-9+]{20,}", r"[A-Za-z0-9+/]{20,}", r"[A-Za-z0-9_-]{20,}")
LENGTH_CLASSES = (20, 28, 40, 64)
BINS_PER_DECADE, DECADES = 8, 12
MARK = "[SECRET]"
#: Results are gathered in arrays of so many, since each step copies what was gathered so far. Even, see ``_spans``.
CHUNK = 256
SEARCH_STEPS = 31


def _let(value: Column, use) -> Column:
    """``use`` of ``value``, which is computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _chunks(items: Column) -> Column:
    """``items`` cut into arrays of CHUNK; at least one, which may be empty."""
    last = lambda x: F.greatest(F.floor((F.size(x) - 1) / CHUNK), F.lit(0)).cast("int")
    return _let(items, lambda x: F.transform(F.sequence(F.lit(0), last(x)), lambda k: F.slice(x, k * CHUNK + 1, F.lit(CHUNK))))


def _running(values: Column, merge) -> Column:
    """0 and then ``merge`` of everything up to each of ``values``."""
    return F.aggregate(values, F.array(F.lit(0)), lambda s, x: F.concat(s, F.array(merge(F.element_at(s, -1), x))))


def _spans(text: Column, pattern: str, kind: int, needs: Column | None = None, keep=None) -> Column:
    """Array of (start, kind, stop, match) of the pattern's matches, in code points.

    One scan puts a control character on both sides of every match; cutting there
    gives gaps and matches in turn. The text's own such characters are swapped
    for another one first, which no pattern matches either. ``needs`` is a cheap test that
    every text with a match passes.
    """
    none = F.array().cast("array<struct<start:int,kind:int,stop:int,match:string>>")
    marked = F.regexp_replace(F.replace(text, F.lit("\x01"), F.lit("\x02")), pattern, "\x01$0\x01")
    parts = F.split(marked, "\x01", -1)
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), none.alias("found"))

    def add(state, part):
        stop = state["at"] + F.char_length(part)
        item = F.array(F.struct(state["at"].alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"), part.alias("match")))
        wanted = state["inside"] if keep is None else state["inside"] & keep(part)
        return F.struct(stop.alias("at"), (~state["inside"]).alias("inside"), F.when(wanted, F.concat(state["found"], item)).otherwise(state["found"]).alias("found"))

    def moved(chunks):
        by = lambda s, at: F.struct((s["start"] + at).alias("start"), s["kind"].alias("kind"), (s["stop"] + at).alias("stop"), s["match"].alias("match"))
        starts = _running(F.transform(chunks, lambda c: c["at"]), lambda a, b: a + b)
        return _let(starts, lambda at: F.flatten(F.transform(chunks, lambda c, k: F.transform(c["found"], lambda s: by(s, F.get(at, k))))))

    scanned = F.transform(_chunks(parts), lambda chunk: F.aggregate(chunk, start, add))
    found = _let(scanned, moved)
    return found if needs is None else F.when(needs, found).otherwise(none)


def _upper_tail(z: Column) -> Column:
    """P(Z > z) for a standard normal Z, by a logistic curve that is right to about 0.0002."""
    return 1 / (1 + F.exp(z * (1.5976 + 0.070566 * z * z)))


def _with(items: Column, **fields) -> Column:
    """Each struct of ``items`` reduced to ``fields``, every one a function of the struct."""
    return F.transform(items, lambda x: F.struct(*[of(x).alias(name) for name, of in fields.items()]))


def _field(name: str):
    return lambda x: x[name]


def randomness(tokens: Column) -> Column:
    """Adds to structs (start, stop, token, encoding) the battery's joint p-value under "drawn uniformly from the alphabet".

    Every step names its results, so later steps refer to them and compute nothing twice.
    """
    kept = {name: _field(name) for name in ("start", "stop", "encoding", "n", "k")}
    alphabets = F.array(*[F.lit(a) for _, a in ENCODINGS])
    total = lambda values, of: F.aggregate(values, F.lit(0.0), lambda s, x: s + of(x))
    flag = lambda condition: F.when(condition, 1.0).otherwise(0.0)
    clip = lambda z: F.greatest(F.least(z, F.lit(30.0)), F.lit(-30.0))
    log_p = lambda p: F.log(F.greatest(F.least(p, F.lit(1.0)), F.lit(1e-12)))

    out = _with(tokens, start=_field("start"), stop=_field("stop"), token=_field("token"), encoding=_field("encoding"), alphabet=lambda x: F.element_at(alphabets, x["encoding"] + 1))
    out = _with(
        out,
        start=_field("start"),
        stop=_field("stop"),
        encoding=_field("encoding"),
        n=lambda x: F.char_length(x["token"]).cast("double"),
        k=lambda x: F.char_length(x["alphabet"]).cast("double"),
        counts=lambda x: F.transform(F.split(x["alphabet"], ""), lambda c: F.char_length(x["token"]) - F.char_length(F.replace(x["token"], c, F.lit("")))),
        codes=lambda x: F.transform(F.split(x["token"], ""), lambda c: F.position(c, x["alphabet"]) - (F.char_length(x["alphabet"]) + 1) / 2),
    )
    following = lambda x: F.zip_with(F.slice(x["codes"], F.lit(1), F.size(x["codes"]) - 1), F.slice(x["codes"], F.lit(2), F.size(x["codes"]) - 1), lambda a, b: a * b)
    out = _with(out, **kept, squares=lambda x: total(x["counts"], lambda c: c * c), high=lambda x: total(x["codes"], lambda c: flag(c > 0)), products=following)
    out = _with(
        out,
        **kept,
        squares=_field("squares"),
        both=lambda x: 2 * x["high"] * (x["n"] - x["high"]),
        runs=lambda x: 1 + total(x["products"], lambda p: flag(p < 0)),
        product=lambda x: total(x["products"], lambda p: p),
    )
    out = _with(
        out,
        **kept,
        uneven=lambda x: clip((x["squares"] * x["k"] / x["n"] - x["n"] - (x["k"] - 1)) / F.sqrt(2 * (x["k"] - 1) * (x["n"] - 1) / x["n"])),
        broken=lambda x: clip(F.abs(x["runs"] - x["both"] / x["n"] - 1) / F.sqrt(F.greatest(x["both"] * (x["both"] - x["n"]), F.lit(1e-9)) / (x["n"] * x["n"] * (x["n"] - 1)))),
        related=lambda x: clip(F.abs(x["product"]) / (F.sqrt(x["n"] - 1) * (x["k"] * x["k"] - 1) / 12)),
    )
    out = _with(out, **kept, half=lambda x: -log_p(_upper_tail(x["uneven"])) - log_p(2 * _upper_tail(x["broken"])) - log_p(2 * _upper_tail(x["related"])))
    return _with(out, **kept, p=lambda x: F.exp(-x["half"]) * (1 + x["half"] + x["half"] * x["half"] / 2))


def _candidates(text: Column) -> Column:
    """Arrays of (start, stop, family, bin) of the long tokens that mix letters and digits, one array per run of symbols.

    A run that fits no encoding, such as a path with a key in it, gives the parts of it that do; these may overlap.
    """
    kind = KINDS.index("random")
    mixes = lambda m: m.rlike(r"[0-9].*[A-Za-z].*[0-9]|[A-Za-z].*[0-9].*[A-Za-z]")

    def parts(run):
        found = F.concat(*[_spans(run["match"], reading, kind, keep=mixes) for reading in READINGS])
        moved = lambda s: F.struct((run["start"] + s["start"]).alias("start"), s["kind"].alias("kind"), (run["start"] + s["stop"]).alias("stop"), s["match"].alias("match"))
        return F.array_distinct(F.transform(found, moved))

    no_encoding = lambda run: run["match"].rlike("[+/]") & run["match"].rlike("[_-]")
    runs = F.transform(_spans(text, CANDIDATE, kind, keep=mixes), lambda run: F.when(no_encoding(run), parts(run)).otherwise(F.array(run)))
    fits = lambda token: F.coalesce(*[F.when(token.rlike("^[" + alphabet.replace("-", r"\-") + "]+$"), F.lit(n)) for n, (_, alphabet) in enumerate(ENCODINGS)])
    tokens = lambda run: _with(run, start=_field("start"), stop=_field("stop"), token=_field("match"), encoding=lambda s: fits(s["match"]))
    length = lambda x: sum((F.when(x["n"] >= low, 1).otherwise(0) for low in LENGTH_CLASSES[1:]), F.lit(0))
    tested = lambda run: _with(
        randomness(F.filter(tokens(run), lambda t: t["encoding"].isNotNull())),
        start=_field("start"),
        stop=_field("stop"),
        family=lambda x: x["encoding"] * len(LENGTH_CLASSES) + length(x),
        bin=lambda x: F.floor(-F.log10(F.greatest(x["p"], F.lit(10.0**-DECADES))) * BINS_PER_DECADE).cast("int"),
    )
    return F.transform(runs, tested)


def dismissal_bars(docs: DataFrame, text_col: str = "text", share: float = 0.01) -> dict[int, int]:
    """Per family of encoding and length class: the smallest bin whose strings are dismissed as not random.

    Over all candidates, a bin's bound holds if at most ``share`` of the strings
    in it and below could be random. The answer has at most one entry per family.
    """
    tokens = docs.select(F.explode(F.flatten(_candidates(F.coalesce(F.col(text_col), F.lit(""))))).alias("c"))
    counts = tokens.groupBy("c.family", "c.bin").count()
    family = Window.partitionBy("family")
    upto = F.sum("count").over(family.orderBy(F.desc("bin")))
    total = F.sum("count").over(family)
    bound = F.pow(F.lit(10.0), -F.col("bin") / BINS_PER_DECADE)
    passed = counts.select("family", "bin", (bound <= share * upto / total).alias("ok")).filter("ok")
    return {row["family"]: row["bar"] for row in passed.groupBy("family").agg(F.min("bin").alias("bar")).collect()}


def _joined(spans: Column) -> Column:
    """Spans (start, kind, stop) of one kind in order, overlapping ones as one."""

    def add(found, span):
        last = F.try_element_at(found, F.lit(-1))
        both = F.struct(last["start"].alias("start"), span["kind"].alias("kind"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        return F.when(span["start"] < last["stop"], F.concat(F.slice(found, F.lit(1), F.size(found) - 1), F.array(both))).otherwise(F.concat(found, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start:int,kind:int,stop:int>>"), add)


def _touches(spans: Column, token: Column) -> Column:
    """Whether ``token`` overlaps one of ``spans``, which are in order and apart: halves them until the last one that starts before its end is left."""

    def halve(state, _):
        return _let(F.floor((state["low"] + state["high"] + 1) / 2).cast("int"), lambda middle: narrowed(state, middle))

    def narrowed(state, middle):
        before = F.get(spans, middle - 1)["start"] < token["stop"]
        return F.when(state["low"] >= state["high"], state).when(before, bounds(middle, state["high"])).otherwise(bounds(state["low"], middle - 1))

    bounds = lambda low, high: F.struct(low.alias("low"), high.alias("high"))
    last = F.aggregate(F.sequence(F.lit(1), F.lit(SEARCH_STEPS)), bounds(F.lit(0), F.size(spans)), halve, lambda s: s["low"])
    return F.coalesce(F.get(spans, last - 1)["stop"] > token["start"], F.lit(False))


def _found(plain: DataFrame, text_col: str, share: float) -> DataFrame:
    """``plain``, whose columns have numbered names, plus ``secrets``."""
    bars = dismissal_bars(plain, text_col, share)
    text = F.coalesce(F.col(text_col), F.lit(""))
    long_enough = lambda m: F.char_length(F.regexp_extract(m, ASSIGN, 2)) >= ASSIGN_VALUE
    sets = F.contains(text, F.lit("=")) | F.contains(text, F.lit(":"))
    bare = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["stop"].alias("stop")))
    base = {
        "assign": bare(_spans(text, ASSIGN, 0, sets, long_enough)),
        "access": bare(_spans(text, ACCESS, 1, F.contains(text, F.lit("AKIA")))),
        "hex": bare(_spans(text, HEX, 2)),
    }
    never = BINS_PER_DECADE * DECADES + 1
    bar = F.array(*[F.lit(bars.get(f, never)) for f in range(len(ENCODINGS) * len(LENGTH_CLASSES))])
    free = lambda c: ~(_touches(F.col("assign"), c) | _touches(F.col("access"), c) | _touches(F.col("hex"), c))
    added = lambda c: F.struct(c["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), c["stop"].alias("stop"))
    random = lambda run: _joined(F.transform(F.filter(run, lambda c: (c["bin"] < F.element_at(bar, c["family"] + 1)) & free(c)), added))
    found = plain.withColumns(base | {"runs": _candidates(text)})
    secrets = F.array_sort(F.concat(*base, F.flatten(F.transform("runs", random))))
    return found.select(*plain.columns, secrets.alias("secrets"))


def find_secrets(docs: DataFrame, text_col: str = "text", share: float = 0.01) -> DataFrame:
    """``docs`` plus ``secrets``: an array of (start, kind, stop) in order, kinds numbered as in ``KINDS``.

    Positions are code points, the stop exclusive. Base patterns always count; a
    random-looking token is added where it does not touch one of them. A null or empty
    text has no secrets. A column named ``secrets`` is replaced, all others are kept.
    """
    plain, name = numbered(docs)
    return _found(plain, name[text_col], share).select(*[F.col(n).alias(c) for c, n in name.items() if c != "secrets"], "secrets")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:stop, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def _without(text: Column, spans: Column) -> Column:
    """``text`` with a mark for every run of ``spans``; each chunk of spans works on its own part of the text."""

    def part(chunk, at, end):
        return _let(F.substring(text, at + 1, end - at), lambda piece: cut(chunk, at, piece))

    def cut(chunk, first, piece):
        def step(state, span):
            gap = F.substring(piece, state["at"] - first + 1, span["start"] - state["at"])
            out = F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(MARK))).otherwise(state["out"])
            return F.struct(F.greatest(state["at"], span["stop"]).alias("at"), out.alias("out"))

        return F.aggregate(chunk, F.struct(first.alias("at"), F.lit("").alias("out")), step, lambda s: s["out"])

    def joined(chunks):
        return _let(_running(F.transform(chunks, lambda c: F.array_max(F.transform(c, lambda s: s["stop"]))), F.greatest), lambda ends: whole(chunks, ends))

    def whole(chunks, ends):
        parts = F.transform(chunks, lambda c, k: part(c, F.get(ends, k), F.get(ends, k + 1)))
        return F.concat(F.array_join(parts, ""), F.substring(text, F.element_at(ends, -1) + 1, F.char_length(text)))

    return _let(_chunks(spans), joined)


def redact(docs: DataFrame, text_col: str = "text", share: float = 0.01) -> DataFrame:
    """``docs`` with every secret in the text replaced by a mark; other texts and all other columns stay as they are."""
    plain, name = numbered(docs)
    text = F.col(name[text_col])
    clean = F.when(F.size("secrets") > 0, _without(text, F.col("secrets"))).otherwise(text)
    return _found(plain, name[text_col], share).withColumn(name[text_col], clean).select(*plain.columns).toDF(*docs.columns)
