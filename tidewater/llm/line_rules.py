"""Line-first cleaning of web text, in Spark expressions only.

Rules look at one line at a time: how it is punctuated, whether it reads like a menu and
whether it is boilerplate. Lines that fail go, and a document goes when it loses too large a
share of its text that way, or when it is too short or repeats itself too much to start with.

Every step is linear in the text's length (sorting aside), and no step compares documents, so
a text of any length costs what its length says and nothing is shuffled. A null text counts as
empty. Columns other than the text are carried along untouched, whatever they are called.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
BLANK = " \t\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEATED = 50  # per cent of words
MAX_LOST = 30  # per cent of the characters of words

#: A mark that ends a sentence or introduces a list, at the end of a line or before a space; scripts without spaces need none.
ENDING = r"""[.!?:;…؟][.!?"'”’»)\]]*($|\s)|[。！？：；।]"""
MARKS = r"[#*$%&|<>!?=_~^\\{}\[\]]"
MAX_MARKS = 10  # per cent of the line's characters
SEPARATORS = r"[|»›•·>]"
MENU_ITEM = 40  # a menu has fewer characters than this between its separators
#: Phrases of legal notices and page furniture; only short lines are judged by them.
BOILERPLATE = (
    r"(?i)all rights reserved|licensed under|released under the|is licensed|copyright (©|\(c\)|[0-9])|terms of (use|service)|privacy policy"
    r"|(accept|use|uses) cookies|(enable|requires) javascript|lorem ipsum|powered by|share (this|on)|sign up|log in|skip to content"
)
BOILERPLATE_CHARS = 200


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is named."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _without(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, "")


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more.

    Windows are compared by 64-bit hash. Equal ones are neighbours once sorted, and the
    places they start at tell how many words they cover together.
    """
    windows = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    step = lambda starts, at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(3)), F.lit(3))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        again = lambda s: F.filter(s, lambda x, i: (x["hash"] == F.get(s, i - 1)["hash"]) | (x["hash"] == F.get(s, i + 1)["hash"]))
        starts = F.sort_array(F.transform(_let(placed, again), lambda x: x["at"]))
        return _let(starts, lambda s: F.aggregate(F.transform(s, lambda at, i: step(s, at, i)), F.lit(0), lambda n, x: n + x))

    return _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def _letters(text: Column) -> Column:
    """Code points of the text's words."""
    return F.char_length(_without(text, SPACE))


def _has_word(line: Column) -> Column:
    return F.char_length(F.rtrim(line, F.lit(BLANK))) > 0


def passes(line: Column) -> Column:
    """Whether a line with words in it is prose: punctuated as such, no menu and no boilerplate."""
    size = F.char_length(line)
    punctuated = line.rlike(ENDING) & (F.char_length(_without(line, MARKS)) * 100 >= size * (100 - MAX_MARKS))
    separators = size - F.char_length(_without(line, SEPARATORS))
    menu = (separators >= 2) & (size < separators * MENU_ITEM)
    return punctuated & ~menu & ~((size <= BOILERPLATE_CHARS) & line.rlike(BOILERPLATE))


def without_failing_lines(text: Column) -> Column:
    """The text's blank lines and those that pass, in order."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line: ~_has_word(line) | passes(line)), "\n")


def judged(text: Column) -> Column:
    """Struct of a text's measures, its remaining ``text`` and whether it is ``kept``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier one) and ``n_repeat_words`` (see ``_repeated_words``)
    describe the text as it came. ``base_failed`` says that it is too short or too repetitive.
    ``kept_chars`` counts the code points of words in lines that pass.
    """
    text = F.coalesce(text, F.lit(""))
    count = lambda n, name: n.cast("long").alias(name)

    def measures(words: Column) -> Column:
        return F.struct(count(F.size(words), "n_words"), count(F.char_length(F.array_join(words, "")), "word_chars"), count(_repeated_words(words), "n_repeat_words"))

    def lines(rows: Column) -> Column:
        return F.size(rows) - F.size(F.array_distinct(rows))

    def verdict(m: Column) -> Column:
        failed = (m["words"]["n_words"] < MIN_WORDS) | (m["words"]["n_repeat_words"] * 100 > m["words"]["n_words"] * MAX_REPEATED)
        word_chars = m["words"]["word_chars"]
        kept_chars = F.when(m["text"] == text, word_chars).otherwise(_letters(m["text"]))
        lost = (word_chars - kept_chars) * 100 > word_chars * MAX_LOST
        return F.struct(
            m["words"]["n_words"].alias("n_words"),
            word_chars.alias("word_chars"),
            m["n_symbols"].alias("n_symbols"),
            m["n_dup_lines"].alias("n_dup_lines"),
            m["words"]["n_repeat_words"].alias("n_repeat_words"),
            failed.alias("base_failed"),
            (~failed & ~lost).alias("kept"),
            count(kept_chars, "kept_chars"),
            m["text"].alias("text"),
        )

    found = F.struct(
        _let(F.array_remove(F.split(text, SPACE), ""), measures).alias("words"),
        count(F.char_length(text) - F.char_length(_without(text, SYMBOLS)), "n_symbols"),
        count(_let(F.filter(F.split(text, "\n"), _has_word), lines), "n_dup_lines"),
        without_failing_lines(text).alias("text"),
    )
    return _let(found, verdict)


def line_report(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(doc_id, measures, base_failed, kept, kept_chars) for every row of ``docs``."""
    return docs.select("doc_id", judged(F.col(text_col)).alias("found")).select("doc_id", "found.*").drop("text")


def clean(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are kept, their text without the lines that fail."""
    remaining = _let(judged(F.col(text_col)), lambda found: F.when(found["kept"], found["text"]))
    return docs.withColumn(text_col, remaining).filter(F.col(text_col).isNotNull())
