"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Texts become templates: numbers, names and units turn into typed
placeholders, other words lose case and punctuation. Windows of template
words are hashed and joined with the windows of the benchmark. A window whose
placeholders were filled anew counts only if they were filled consistently:
places that hold one value in the question hold one value in the document,
and places that differ there differ here. Windows of mostly placeholders would
match any table or sum, so they count only with their own values. Questions
shorter than a window are found word for word, and with other numbers if enough
words of their own are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import staged
from strata.sources.tables import read_table

#: Words in a window, and how many of them may be placeholders that are filled anew.
WINDOW = 8
SLOTS = 3
#: Words other than numbers and units that a shorter question needs to be found with other numbers.
FIXED = 4
#: Up to so many benchmark windows go to every executor; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000
UNITS = ("mm|cm|dm|m|km|inch|inches|ft|feet|miles?|g|mg|kg|lbs?|tons?|ml|l|lit(?:er|re)s?|s|sec|seconds?|min|minutes?|h|hours?|days?"
         "|weeks?|months?|years?|percent|dollars?|euros?|cents?|pounds?|degrees?|kmh|mph|watts?|kw|volts?")
_S = r"\x20\x09-\x0D"
#: Begins a slot; a character for private use, which texts don't hold.
_SLOT = "\uE000"


def template_words(text) -> Column:
    """A text's words in lower case without punctuation; a slot is a mark, its type n, u or p, and its value.

    A word with a digit is a number, a unit's name after a number a unit, and a
    capitalised word after a small one or a comma a name. A null text has none.
    """
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), rf"(?<![^{_S}])[^{_S}0-9]*+[0-9][^{_S}]*+", f"{_SLOT}n$0")
    marked = F.regexp_replace(marked, rf"(?i)({_SLOT}n[^{_S}]*+[{_S}]++)({UNITS})(?![^{_S}.,;:?!)])", f"$1{_SLOT}u$2")
    marked = F.regexp_replace(marked, rf"(?<=[\p{{Ll}},][{_S}])(?=\p{{Lu}}\p{{Ll}})", f"{_SLOT}p")
    plain = F.regexp_replace(F.lower(marked), rf"[^\p{{L}}\p{{M}}\p{{N}}{_SLOT}{_S}]++", "")
    return F.split(F.btrim(plain, F.lit(" \t\n\x0b\f\r")), rf"[{_S}]++")


def _windowed(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row for each window of `_words`: the columns `keep`, its place from 0 and its hash, in which slots of one type are equal."""
    hashes = F.transform("_words", lambda w: F.xxhash64(F.when(w.startswith(_SLOT), F.substring(w, 1, 2)).otherwise(w)))
    first = F.when(F.size("_hashes") >= WINDOW, F.sequence(F.lit(1), F.size("_hashes") - WINDOW + 1))
    windows = F.transform(first, lambda i: F.xxhash64(F.slice("_hashes", i, WINDOW)))
    return rows.withColumn("_hashes", hashes).select(*keep, F.posexplode(windows).alias("at", "window"))


def _as_written(w) -> Column:
    """A word without the mark of a slot."""
    return F.when(w.startswith(_SLOT), F.substr(w, F.lit(3))).otherwise(w)


def _is_number(w) -> Column:
    return w.startswith(f"{_SLOT}n") | w.startswith(f"{_SLOT}u")


def _exact_windows(words, length: int | Column, refilled: bool = False) -> Column:
    """The windows of `length` words, each as struct<at, length, refilled, window>; none for a shorter text.

    Words count as written. With `refilled`, numbers and units don't: each
    counts as the place of the first one in its window with the same value.
    """
    plain = F.transform(words, lambda w: F.xxhash64(_as_written(w)))
    first = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)).otherwise(F.array().cast("array<int>"))

    def window(i) -> Column:
        if not refilled:
            return F.slice(plain, i + 1, length)
        some = F.slice(words, i + 1, length)
        return F.transform(some, lambda w: F.when(_is_number(w), F.concat(F.lit(_SLOT), F.array_position(some, w))).otherwise(_as_written(w)))

    return F.transform(first, lambda i: F.struct(
        i.alias("at"), F.lit(length).alias("length"), F.lit(refilled).alias("refilled"), F.xxhash64(window(i)).alias("window")))


def _slots(at) -> Column:
    """The slots among the words of the window at a place."""
    return F.filter(F.slice("_words", at + 1, WINDOW), lambda w: w.startswith(_SLOT))


def _repeats(slots) -> Column:
    """For each slot the first one with its value: equal for windows that are filled alike."""
    return F.transform(slots, lambda v: F.array_position(slots, v))


def _keyed(documents: DataFrame) -> DataFrame:
    """(doc_id, _key, text): ids may be null or repeated, so documents are told apart by a hash of id and text."""
    return documents.select("doc_id", F.xxhash64("doc_id", "text").alias("_key"), "text")


def _exact_matches(words: DataFrame, exact: DataFrame) -> DataFrame:
    """Where documents (doc_id, _key, _words) hold the windows (item_id, _w): (doc_id, _key, at, _items)."""
    kind = ["length", "refilled"]
    exact = exact.select("item_id", "_w.*").groupBy(*kind, "window").agg(F.collect_set("item_id").alias("_items"))
    exact = staged(exact, "exact-windows")
    kinds = {(r.length, r.refilled): r["count"] for r in exact.groupBy(*kind).count().collect()}
    if not kinds:
        return words.select("doc_id", "_key", F.lit(0).alias("at"), F.array().cast(exact.schema["_items"].dataType).alias("_items")).limit(0)
    if sum(kinds.values()) <= BROADCAST_WINDOWS:
        exact = F.broadcast(exact)
    windows = words.select("doc_id", "_key", F.explode(F.concat(*[_exact_windows(F.col("_words"), *k) for k in sorted(kinds)])).alias("_w"))
    return windows.select("doc_id", "_key", "_w.*").join(exact, [*kind, "window"]).select("doc_id", "_key", "at", "_items")


def _found(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`leaks` with the `_key` of each document."""
    items = benchmark.select("item_id", template_words(F.col("text")).alias("_words"))
    known = _windowed(items, ["item_id", "_words"]).withColumn("slots", _slots(F.col("at")))
    exact = known.filter(F.size("slots") > SLOTS).select("item_id", F.explode(_exact_windows(F.slice("_words", F.col("at") + 1, WINDOW), WINDOW)).alias("_w"))
    short = items.filter((F.size("_words") < WINDOW) & (F.col("_words")[0] != "")).withColumn("_fixed", F.size(F.filter("_words", lambda w: ~_is_number(w))))
    refill = (F.col("_fixed") >= FIXED) & (F.col("_fixed") < F.size("_words"))
    for some, refilled in ((short.filter(~refill), False), (short.filter(refill), True)):
        exact = exact.unionByName(some.select("item_id", F.explode(_exact_windows(F.col("_words"), F.size("_words"), refilled)).alias("_w")))
    known = known.filter(F.size("slots") <= SLOTS).select("item_id", "window", F.when(F.size("slots") > 1, _repeats(F.col("slots"))).alias("repeats"))
    known = staged(known.groupBy("window", "repeats").agg(F.collect_set("item_id").alias("_items")), "benchmark-windows")
    if known.count() <= BROADCAST_WINDOWS:
        known = F.broadcast(known)
    texts = _keyed(documents)
    words = texts.select("doc_id", "_key", template_words(F.col("text")).alias("_words"))
    place = ["doc_id", "_key", "at", "_items"]
    found = staged(_windowed(words, ["doc_id", "_key"]).join(known, "window"), "window-matches")
    # Only windows with two slots or more can be filled inconsistently; their documents are read again,
    # each once with all of its places.
    asked = found.filter("repeats is not null").groupBy("_key").agg(F.collect_set(F.struct("at", "repeats", "_items")).alias("_asked"))
    asked = staged(asked.withColumnRenamed("_key", "_asked_key"), "window-slots")
    checked = texts.join(asked, F.col("_key") == F.col("_asked_key")).select("doc_id", "_key", template_words(F.col("text")).alias("_words"), "_asked")
    alike = F.filter("_asked", lambda a: _repeats(_slots(a["at"])) == a["repeats"])
    checked = checked.select("doc_id", "_key", F.explode(alike).alias("_a")).select("doc_id", "_key", "_a.at", "_a._items")
    found = found.filter("repeats is null").select(*place).unionByName(checked).unionByName(_exact_matches(words, exact))
    found = found.groupBy("doc_id", "_key", "_items").agg(F.collect_set("at").alias("_at"))
    return found.groupBy("doc_id", "_key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_items")))).alias("items"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_at")))).cast("long").alias("windows"))


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold part of a benchmark text: (doc_id, items, windows).

    `items` are the sorted ids of the items found, `windows` counts the places
    in the document where a window matches. An item of under WINDOW words is one
    window of its own length. It is found as written, but for case and
    punctuation; if FIXED of its words are no numbers or units, also with other
    numbers. Null texts and those without words match nothing. Documents of one
    id, or without any, are judged each by its own text.
    """
    return _found(documents, benchmark).drop("_key")


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the benchmark items that it holds: (doc_id, leaked, items, windows)."""
    documents = read_table(spark, root, "documents")
    found = staged(_found(documents, read_table(spark, root, "benchmark")).drop("doc_id"), "leaks").withColumnRenamed("_key", "_found")
    joined = _keyed(documents).drop("text").join(found, F.col("_key") == F.col("_found"), "left")
    return joined.select("doc_id", F.col("_found").isNotNull().alias("leaked"),
                         F.coalesce("items", F.array().cast("array<bigint>")).alias("items"), F.coalesce("windows", F.lit(0)).alias("windows"))


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark text, with all their columns."""
    found = staged(_found(documents, benchmark).select(F.col("_key").alias("_found")), "leaks")
    return documents.join(found, F.xxhash64(documents["doc_id"], documents["text"]) == F.col("_found"), "left_anti")
