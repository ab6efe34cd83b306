"""Benchmark passages in documents, also when numbers, names or units changed.

Texts are reduced to templates: numbers, units and names become typed
placeholders, case and punctuation go. Windows of the benchmark's templates are
joined by hash with those of the documents. Both give a window at every word, so
one unchanged run of a window's length is certain to match. Each match lays the
item beside the document. Inserted or missing words move the rest of a copy, so
shorter runs count a few words further on or back too. Enough of the item's words
must agree, and in runs of a window's length one value of the item must always
have become the same value in the document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.staging import staged
from visitflow.sources.tables import read_table

# Words in a window. Shorter items are too short to tell from chance.
WINDOW = 6
# Share of an item's words that a document must hold in place.
COVERAGE = 0.5
# Words that must agree in a row to count where a copy has moved.
MOVED = 3

UNITS = [
    "mm", "cm", "m", "km", "in", "inch", "inches", "ft", "foot", "feet", "yd", "yard", "yards", "mile", "miles",
    "mg", "g", "kg", "gram", "grams", "ton", "tons", "oz", "ounce", "ounces", "lb", "lbs", "pound", "pounds",
    "ml", "l", "liter", "liters", "litre", "litres", "gallon", "gallons", "ms", "s", "sec", "second", "seconds",
    "min", "minute", "minutes", "h", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years",
    "percent", "dollar", "dollars", "cent", "cents", "euro", "euros", "mph", "kmh", "w", "kw", "v", "hz", "kb", "mb", "gb",
]

# Placeholders hold a digit, which no other template word does.
NUMBER, UNIT, NAME = "0", "0u", "0n"

# Each pattern begins with a single character or class, so that most positions
# of a text are ruled out at once.
_NAME = r"\p{Lu}(?<=[^.!?\s]['\"(]?[ \t]['\"(]?\p{Lu})\p{L}*"
_NUMBER = r"\d(?:[\d.,]*\d)?"
_UNIT = rf"(?i:{'|'.join(sorted(UNITS, key=len, reverse=True))})(?![\p{{L}}\p{{N}}])"
_MARKS = r"[!-/:-@\[-`{-~\u2010-\u2027\u00ab\u00bb\u00a1\u00bf]+"


def plain_words(text: Column) -> Column:
    """The words of a text in lower case, without punctuation marks."""
    return F.split(F.btrim(F.regexp_replace(F.lower(text), _MARKS, ""), F.lit(" \t\r\n")), r"\s+")


def evened(text: Column) -> Column:
    """The text with a unit as a word of its own and a name of several words as one."""
    apart = F.regexp_replace(text, rf"(\d)[ \t\u00a0-]?({_UNIT})", "$1 $2")
    return F.regexp_replace(apart, rf"({_NAME})[ \t](?=\p{{Lu}})", "$1")


def template_words(text: Column) -> Column:
    """The words of an evened text with placeholders for numbers, for units after them and for names.

    A capital letter starts a name unless a sentence or a line starts there.
    """
    numbered = F.regexp_replace(text, _NUMBER, NUMBER)
    united = F.regexp_replace(numbered, f"{NUMBER} {_UNIT}", f"{NUMBER} {UNIT}")
    return plain_words(F.regexp_replace(united, _NAME, NAME))


def _with_windows(texts: DataFrame, text: str, place: str) -> DataFrame:
    """The place and hash of each window of the texts' templates, instead of the texts.

    The words are a column of their own, as a function of each window's place
    would otherwise derive them again and again.
    """
    words = texts.withColumn("words", template_words(evened(F.col(text)))).drop(text)
    starts = F.sequence(F.lit(1), F.size("words") - WINDOW + 1)
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, F.lit(WINDOW))))
    return words.select("*", F.posexplode(F.when(F.size("words") >= WINDOW, windows)).alias(place, "window")).drop("words")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _runs_marked(marks: Column, length: int, mark: str) -> Column:
    """Each 1 in a run of at least ``length`` ones becomes ``mark``."""
    return F.regexp_replace(marks, rf"(?:(?=1{{{length}}})|\G(?!^))1", mark)


def _agreement(shift: Column) -> Column:
    """A digit for each word of the item, by the run of agreeing words that it is in.

    The document's words stand ``shift`` places further on. 0: differs, 1: a run
    shorter than MOVED, 2: shorter than a window, 3: a window or longer.
    """

    def same(i: Column) -> Column:
        equal = (F.get("old", i) == F.get("new", i + shift)) | (F.get("was", i) == F.get("is", i + shift))
        return F.when(equal, "1").otherwise("0")

    marks = F.array_join(F.transform(F.sequence(F.lit(0), F.size("old") - 1), same), "")
    return _runs_marked(_runs_marked(marks, WINDOW, "3"), MOVED, "2")


def _words_found() -> Column:
    """The item's words that the document holds, each by the nearest shift that has it.

    At the shift of the match itself single words count. Others count up to half
    of the item's length away, and there only in runs.
    """
    away = F.transform(F.sequence(F.lit(0), F.size("old")), lambda k: F.when(k % 2 == 0, -F.shiftright(k, 1)).otherwise(F.shiftright(k + 1, 1)))
    laid = F.transform(away, lambda a: F.struct((F.col("shift") + a).alias("shift"), F.when(a == 0, "1").otherwise("2").alias("least"), _agreement(F.col("shift") + a).alias("marks")))

    def word(i: Column, laid: Column) -> Column:
        def mark(at: Column) -> Column:
            return F.substring(at["marks"], i + 1, F.lit(1))

        def found(at: Column) -> Column:
            slot = F.get("old", i).contains("0") & (mark(at) == "3")
            return F.when(at.isNotNull(), F.struct(slot.alias("slot"), F.get("was", i).alias("was"), F.get("is", i + at["shift"]).alias("is")))

        return _let(F.get(F.filter(laid, lambda at: mark(at) >= at["least"]), F.lit(0)), found)

    words = _let(laid, lambda laid: F.transform(F.sequence(F.lit(0), F.size("old") - 1), lambda i: word(i, laid)))
    return F.filter(words, lambda w: w.isNotNull())


def benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Return one row for each document and benchmark item that it holds.

    Columns: ``doc_id``, ``text_key`` (hash of the document's text), ``item_id``,
    ``coverage`` (share of the item's words found), ``n_slots`` (placeholders
    compared) and ``n_changed`` (those whose value differs from the item's, 0
    for a plain copy). Null and empty texts and items shorter than a window
    match nothing. Repeated rows are reported once; other columns are ignored.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("item")).distinct()
    items = items.withColumn("item_key", F.xxhash64("item_id", "item"))
    # Written, so that its size is known and a small one need not move the documents' windows.
    wanted = staged(_with_windows(items, "item", "at").select("item_key", "at", "window"), "benchmark-windows")
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    held = _with_windows(texts, "text", "place")
    # Written, so that its size is known when the texts are fetched again.
    copies = held.join(wanted, "window").select("doc_id", "text_key", "item_key", (F.col("place") - F.col("at")).alias("shift"))
    copies = copies.groupBy("doc_id", "text_key", "item_key").agg(F.collect_set("shift").alias("shifts"))
    copies = staged(copies, "benchmark-copies")

    texts = texts.select(F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key"), "text")
    beside = copies.join(texts, F.expr("text_key = own_key and doc_id <=> own_id")).join(items, "item_key")
    beside = beside.withColumns({"item": evened(F.col("item")), "text": evened(F.col("text"))})
    words = {"old": template_words(F.col("item")), "new": template_words(F.col("text")), "was": plain_words(F.col("item")), "is": plain_words(F.col("text"))}
    beside = beside.withColumns(words).select("doc_id", "text_key", "item_id", *words, F.explode("shifts").alias("shift"))
    # A generator of one row keeps the words found from being derived again for each use.
    compared = beside.select("doc_id", "text_key", "item_id", F.size("old").alias("n_words"), F.explode(F.array(_words_found())).alias("same"))
    slots = F.transform(F.filter("same", lambda w: w["slot"]), lambda w: F.struct(w["was"].alias("was"), w["is"].alias("is")))
    compared = compared.withColumn("slots", slots).withColumn("coverage", F.size("same") / F.col("n_words"))
    values = F.array_distinct("slots")
    return (
        compared.where(F.col("coverage") >= COVERAGE)
        .where(F.size(values) == F.size(F.array_distinct(F.transform(values, lambda s: s["was"]))))
        .withColumn("n_changed", F.size(F.filter("slots", lambda s: s["was"] != s["is"])))
        .groupBy("doc_id", "text_key", "item_id")
        .agg(F.max_by(F.struct("coverage", F.size("slots").alias("n_slots"), "n_changed"), F.struct("coverage", -F.col("n_changed"))).alias("best"))
        .select("doc_id", "text_key", "item_id", "best.*")
    )


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = benchmark_leaks(documents, benchmark).select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).distinct()
    return documents.join(leaks, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__key")), "left_anti")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
