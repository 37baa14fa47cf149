"""Group near-duplicate documents with order MinHash sketches and alignment.

A sketch draws, several times, the few five-word runs of a text that a random
order puts first, and keeps them in text order: two texts share a draw about
as often as they are alike in words and in their order. Runs carry the number
of their occurrence, so repetition counts. Documents that share a draw are
compared with the draw's leaders, and then with all others of the draw that
aren't in their class yet: their runs must overlap by at least the wanted
similarity, and an alignment of their words must agree. Draws of many unlike
documents, such as those of a common passage, are first split by the rarest
runs of each. Links are joined to classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import session
from strata.llm.common import staged
from strata.llm.wordhash import int_lists, mixed, run_hashes, text_chunks, word_hashes, word_spans
from strata.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
#: Draws, and runs kept in each: texts of similarity 0.8 share none of 16 draws once in 100,000 times.
DRAWS = 16
KEPT = 3
#: Documents compared with one copy of their leader.
_TOGETHER = 500
#: Documents of a draw that are compared each with each; larger draws are split by rare runs.
SMALL = 32
_SEEDS = mixed(np.arange(1, DRAWS + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def runs(words: np.ndarray, n: int = WORDS) -> np.ndarray:
    """Hashes of a text's runs of n words; a shorter text is one run."""
    return run_hashes(words, min(n, len(words))) if len(words) else np.empty(0, np.uint64)


def sketch(words: np.ndarray) -> np.ndarray:
    """The order MinHash draws of a text, given its hashed words."""
    own = runs(words)
    if not len(own):
        return np.empty(0, np.int64)
    order = np.argsort(own, kind="stable")
    new = np.concatenate(([True], own[order][1:] != own[order][:-1]))
    if not new.all():
        first = np.flatnonzero(new)
        place = np.empty(len(own), np.uint64)
        place[order] = np.arange(len(own)) - np.repeat(first, np.diff(first, append=len(own)))
        own = mixed(own + place * np.uint64(0x9E3779B97F4A7C15))
    ranks = mixed(own[None] ^ _SEEDS[:, None])
    kept = np.argpartition(ranks, KEPT - 1, axis=1)[:, :KEPT] if len(own) > KEPT else np.tile(np.arange(len(own)), (DRAWS, 1))
    out = _SEEDS.copy()
    for run in own[np.sort(kept, axis=1)].T:
        out = mixed(out * np.uint64(31) + run)
    return out.view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared distinct runs of two texts as a share of all."""
    a, b = np.unique(runs(a)), np.unique(runs(b))
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / max(1, len(a) + len(b) - both)


def aligned(a: list, b: list, band: int) -> int:
    """Most words of two texts that match in order, none more than `band` places apart.

    Bits of one number hold a row of the alignment.
    """
    low = 0
    while low < min(len(a), len(b)) and a[low] == b[low]:
        low += 1
    high = 0
    while high < min(len(a), len(b)) - low and a[-1 - high] == b[-1 - high]:
        high += 1
    a, b = a[low: len(a) - high], b[low: len(b) - high]
    places: dict = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full, window = (1 << len(a)) - 1, (1 << 2 * band + 1) - 1
    row = full
    for j, word in enumerate(b):
        near = window << j - band if j >= band else window >> band - j
        hit = row & places.get(word, 0) & near
        row = ((row + hit) | (row - hit)) & full
    return low + high + len(a) - row.bit_count()


def alike(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> bool:
    """Whether two texts of hashed words are near duplicates."""
    short, long = sorted((len(a), len(b)))
    if short < least * long - 2 * WORDS or similarity(a, b) < least:
        return False
    return aligned(a.tolist(), b.tolist(), max(8, long - int(least * long))) >= least * long


def _words(column) -> Iterator[np.ndarray]:
    """Each text's hashed words."""
    for _, _, data, offsets in text_chunks(column):
        starts, ends, first = word_spans(data, offsets)
        hashes = word_hashes(data, starts, ends)
        yield from (hashes[a:b] for a, b in zip(first, first[1:]))


def _listed(values, of: str):
    """Gives each row the list of numbers that `values` finds for its text's hashed words, named `of`, in place of the text."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [values(words) for words in _words(batch.column("text"))]
            ends = np.concatenate(([0], np.cumsum([len(x) for x in found])))
            flat = np.concatenate([np.empty(0, np.int64), *found])
            names = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), int_lists(flat, ends)], [*names, of])
    return listed


def _compared(least: float):
    """Rows come by leader, the leader first; gives the ids of those like it."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, own = None, None
        for batch in batches:
            links = []
            for doc_id, led_by, words in zip(batch.column("doc_id").to_pylist(), batch.column("leader").to_pylist(), _words(batch.column("text"))):
                if doc_id == led_by:
                    leader, own = doc_id, words.copy()
                elif led_by == leader and alike(own, words, least):
                    links.append((leader, doc_id))
            yield _link_rows(links)
    return compare


def links_among(documents: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """Those of the pairs (leader, doc_id) that are near duplicates, as (a, b)."""
    spark = documents.sparkSession
    led = pairs.groupBy("leader").agg(F.ceil(F.count("*") / _TOGETHER).cast("int").alias("parts"))
    copies = led.select("leader", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("leader").alias("_id"))
    members = pairs.join(led, "leader").select("leader", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int").alias("part"), F.col("doc_id").alias("_id"))
    wanted = copies.unionByName(members)
    texts = documents.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("_id")).select("leader", "part", "doc_id", "text")
    texts = texts.repartition(session.python_partitions(spark), "leader", "part")
    texts = texts.sortWithinPartitions("leader", "part", F.col("doc_id") != F.col("leader"))
    return texts.mapInArrow(_compared(least), "a bigint, b bigint")


class _Part:
    """Texts of one draw, whose runs are indexed to find all that are alike to another at once."""

    def __init__(self):
        self.rows: list[tuple[int, int, np.ndarray]] = []
        self.leaders: list[int] = []
        self.runs = None

    def _index(self) -> None:
        own = [np.unique(runs(words)) for _, _, words in self.rows]
        self.sizes, flat = np.array([len(x) for x in own]), np.concatenate(own)
        order = np.argsort(flat, kind="stable")
        self.runs, self.text = flat[order], np.repeat(np.arange(len(own)), self.sizes)[order]
        self.classes = np.array([x[1] for x in self.rows])

    def links(self, doc_id: int, of: int, words: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
        """One link from a text of class `of` to each other class here that has one like it."""
        if not self.rows:
            return
        if self.runs is None:
            self._index()
        own = np.unique(runs(words))
        low, high = (np.searchsorted(self.runs, own, side) for side in ("left", "right"))
        n = high - low
        both = np.bincount(self.text[np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)], minlength=len(self.rows))
        near = (both >= least * (len(own) + self.sizes - both) - 1e-6) & (self.classes != of)
        linked = set()
        for other, its, held in (self.rows[i] for i in np.flatnonzero(near)):
            if its not in linked and alike(words, held, least):
                linked.add(its)
                yield doc_id, other


def _met(least: float):
    """Rows come by draw and part, a part's own texts first; gives links between texts that lead and the part's own."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def own_links() -> list[tuple[int, int]]:
            leaders, part.leaders = part.leaders, []
            return [x for i in leaders for x in part.links(*part.rows[i], least)]

        at, part = None, _Part()
        links: list[tuple[int, int]] = []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("draw", "part", "here", "leads", "doc_id", "class")]
            for draw, number, here, leads, doc_id, of, words in zip(*columns, _words(batch.column("text"))):
                if (draw, number) != at:
                    links += own_links()
                    at, part = (draw, number), _Part()
                if here:
                    part.leaders += [len(part.rows)] * leads
                    part.rows.append((doc_id, of, words.copy()))
                else:
                    links += part.links(doc_id, of, words, least)
            yield _link_rows(links)
            links = []
        yield _link_rows(own_links())
    return meet


def _link_rows(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def links_across(documents: DataFrame, drawn: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join all classes with near duplicates in one draw, from rows (draw, doc_id, class).

    Documents outside a draw's largest class lead: each is compared with all
    of the draw. Large draws are cut into parts, and leaders go to every part.
    """
    sizes = drawn.groupBy("draw", "class").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy(F.col("draw").alias("_draw")).agg(F.max_by("class", F.struct("n", "class")).alias("largest"), F.ceil(F.sum("n") / _TOGETHER).cast("int").alias("parts"))
    rows = drawn.join(sizes, F.col("draw") == F.col("_draw")).withColumns({
        "leads": F.col("class") != F.col("largest"), "own": F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")})
    rows = rows.withColumn("part", F.explode(F.when(F.col("leads"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("own"))))
    rows = rows.select("draw", "part", (F.col("part") == F.col("own")).alias("here"), "leads", F.col("doc_id").alias("_id"), "class")
    texts = documents.select("doc_id", "text").join(rows, F.col("doc_id") == F.col("_id")).drop("_id")
    texts = texts.repartition(session.python_partitions(documents.sparkSession), "draw", "part").sortWithinPartitions("draw", "part", ~F.col("here"))
    return texts.mapInArrow(_met(least), "a bigint, b bigint")


def classes(links: DataFrame) -> DataFrame:
    """Connected documents of links (a, b): (id, class), the class being its smallest id.

    Each pass takes the smallest class among a document's neighbours, and then
    that class's own; it ends when none has changed.
    """
    edges = staged(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    found = edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("class"))
    found = staged(found, "classes")
    while True:
        near = edges.join(found, F.col("b") == F.col("id")).groupBy("a").agg(F.min("class").alias("near"))
        lower = found.join(near, F.col("id") == F.col("a")).select("id", F.least("class", "near").alias("class"), F.col("class").alias("old"))
        above = found.select(F.col("id").alias("_id"), F.col("class").alias("_class"))
        jumped = staged(lower.join(above, F.col("class") == F.col("_id")).select("id", F.least("class", "_class").alias("class"), "old"), "classes")
        changed = jumped.filter("class != old").limit(1).count()
        found = jumped.select("id", "class")
        if not changed:
            return found


def _rare_runs(documents: DataFrame, ids: DataFrame, least: float) -> DataFrame:
    """The documents `_id` by their rarest runs: (draw, doc_id).

    Each has as many of its runs as two texts can't all differ in if they are
    alike: such texts always share one of these.
    """
    texts = documents.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("_id"), "left_semi")
    held = staged(texts.mapInArrow(_listed(lambda words: np.unique(runs(words)).view(np.int64), "runs"), "doc_id bigint, runs array<bigint>"), "runs")
    each = held.select("doc_id", F.size("runs").alias("n_runs"), F.explode("runs").alias("run"))
    shared = each.groupBy(F.col("run").alias("_run")).agg(F.count("*").alias("n")).filter("n > 1")
    shared = each.join(shared, F.col("run") == F.col("_run")).groupBy("doc_id", "n_runs").agg(F.array_sort(F.collect_list(F.struct("n", "run"))).alias("shared"))
    # Runs that no other text has come first.
    wanted = F.col("n_runs") - F.ceil(F.col("n_runs") * least - 1e-6) + 1 - (F.col("n_runs") - F.size("shared"))
    rare = F.slice("shared", F.lit(1), F.greatest(wanted, F.lit(0)).cast("int"))
    return shared.select("doc_id", F.explode(rare).alias("_rare")).select(F.col("_rare.run").alias("draw"), "doc_id")


def _mixed(drawn: DataFrame, found: DataFrame) -> DataFrame:
    """Rows (draw, doc_id) of draws whose documents aren't all in one class, with `class` and the draw's number of documents `n`."""
    found = found.select(F.col("id").alias("_id"), "class")
    drawn = drawn.join(found, F.col("doc_id") == F.col("_id"), "left").select("draw", "doc_id", F.coalesce("class", "doc_id").alias("class"))
    counts = drawn.groupBy("draw").agg(F.count("*").alias("n"), F.min("class").alias("_low"), F.max("class").alias("_high")).filter("_low < _high")
    return drawn.join(counts.select(F.col("draw").alias("_draw"), "n"), F.col("draw") == F.col("_draw")).select("draw", "doc_id", "class", "n")


def near_duplicates(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The class of every document: (doc_id, class_id), class_id being the smallest doc_id in it.

    Equal texts share a class, empty and null ones too. Texts of under five
    words have only equal ones. Equal texts are compared once, through their
    smallest doc_id. A draw's documents are compared with its leaders first,
    the text with most copies and the oldest, which joins large classes; then
    all documents of a draw that are still in different classes are compared.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"), "text")
    drawn = rows.mapInArrow(_listed(sketch, "draws"), "doc_id bigint, h1 bigint, h2 bigint, draws array<bigint>")
    drawn = staged(drawn, "sketches")
    equal = drawn.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.min_by("draws", "doc_id").alias("draws"))
    equal = staged(equal, "texts")
    texts = equal.select(F.col("first").alias("doc_id"), "copies", F.explode("draws").alias("draw"))
    led = texts.groupBy("draw").agg(F.count("*").alias("n"), F.max_by("doc_id", F.struct("copies", -F.col("doc_id"))).alias("most"), F.min("doc_id").alias("oldest"))
    led = led.filter("n > 1").select(F.col("draw").alias("_draw"), "most", "oldest")
    shared = staged(texts.join(led, F.col("draw") == F.col("_draw")).select("draw", "doc_id", "most", "oldest"), "shared")
    # Most texts share no draw: the others are picked once, so that no later step reads or moves the rest.
    sharing = shared.select(F.col("doc_id").alias("_id")).distinct()
    documents = staged(documents.select("doc_id", "text").join(sharing, F.col("doc_id") == F.col("_id"), "left_semi"), "candidates")
    pairs = shared.select(F.explode(F.array_distinct(F.array("most", "oldest"))).alias("leader"), "doc_id").filter("doc_id != leader").distinct()
    links = staged(links_among(documents, pairs, least), "links")
    found = classes(links)
    open_draws = staged(_mixed(shared.select("draw", "doc_id"), found), "open")
    large = open_draws.filter(F.col("n") > SMALL).select(F.col("doc_id").alias("_id")).distinct()
    split = _mixed(_rare_runs(documents, large, least), found)
    across = open_draws.filter(F.col("n") <= SMALL).unionByName(split).select("draw", "doc_id", "class")
    found = classes(links.unionByName(links_across(documents, staged(across, "across"), least)))
    joined = equal.select("h1", "h2", "first").join(found, F.col("first") == F.col("id"), "left")
    joined = joined.select(F.col("h1").alias("_h1"), F.col("h2").alias("_h2"), F.coalesce("class", "first").alias("class_id"))
    return drawn.select("doc_id", "h1", "h2").join(joined, (F.col("h1") == F.col("_h1")) & (F.col("h2") == F.col("_h2"))).select("doc_id", "class_id")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_duplicates(read_table(spark, root, "documents"))


def distinct_documents(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One document of each class, the one with the smallest doc_id, with all its columns."""
    dropped = near_duplicates(documents, least).filter("doc_id != class_id").select(F.col("doc_id").alias("_id"))
    return documents.join(staged(dropped, "duplicates"), F.col("doc_id") == F.col("_id"), "left_anti")
