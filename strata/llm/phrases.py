"""Mine phrases whose words occur together far more often than apart.

Words are counted first, and then pairs of frequent words: text that begins
with a rare pair is abandoned there. Every other place in a text becomes a
suffix of up to four words, and suffixes travel to shards by their leading
words. A shard sorts pointers to its suffixes by a three-way quicksort, word
by word: all that equal the pivot go on to the next word, and their number is
how often that phrase occurs. Partitions too small to hold a frequent phrase
are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import staged
from strata.llm.wordhash import mixed, text_chunks, word_hashes, word_spans
from strata.sources.tables import read_table

LONGEST = 4
LEAST = 30
TOP = 2000
#: A phrase inside a longer one goes if the longer one has at least this share of its occurrences: four fifths.
_INSIDE = (4, 5)
#: Words whose suffixes one shard sorts, about.
SHARD = 1_000_000
_CHUNK = 1 << 21
#: Bits, as powers of two, of the filters that tell most rare words and pairs; a larger vocabulary only lets more rare ones pass.
_WORD_BITS, _PAIR_BITS = 24, 26
_NO_LANG = "und"
#: Small letters, spaces between words, and line feeds where a phrase can't go on.
_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[65:91] += 32
_BYTES[9] = 32
_BYTES[[ord(c) for c in ".,;:!?\n\v\f\r"]] = 10


class Words:
    """The words of some texts: their bytes, spans, hashes with the language, and the piece that each stands in."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray):
        data = _BYTES[data]
        self.raw = data.tobytes()
        self.starts, self.ends, first = word_spans(data, offsets)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        self.hashes = _with_lang(word_hashes(data, self.starts, self.ends), langs[self.text])
        # Breaks before a word, counted with one for each text before it.
        self.piece = np.cumsum(data == 10)[self.starts] + self.text if len(self.starts) else np.empty(0, np.int64)

    def strings(self, places: np.ndarray) -> list[bytes]:
        return [self.raw[a:b] for a, b in zip(self.starts[places].tolist(), self.ends[places].tolist())]


def _lang_hashes(langs: list[str]) -> np.ndarray:
    raw = [x.encode() for x in langs]
    ends = np.cumsum([len(x) for x in raw])
    data = np.frombuffer(b"".join(raw), np.uint8)
    return word_hashes(data, ends - [len(x) for x in raw], ends) if len(raw) else np.empty(0, np.uint64)


def _with_lang(words: np.ndarray, langs: np.ndarray) -> np.ndarray:
    """Hashes of words in their languages; "en" in "es" differs from "es" in "en"."""
    return mixed(words * np.uint64(3) + langs)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[str], np.ndarray]]:
    """Words of texts in chunks, the languages there, and each text's language by number."""
    for batch in batches:
        for low, high, data, offsets in text_chunks(batch.column("text"), _CHUNK):
            coded = batch.column("lang")[low:high].dictionary_encode()
            langs, own = coded.dictionary.to_pylist(), coded.indices.to_numpy()
            yield Words(data, offsets, _lang_hashes(langs)[own]), langs, own


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce("lang", F.lit(_NO_LANG)).alias("lang"), "text")


def word_counts(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """Words with at least `least` occurrences in their language, (lang, word, n), and a row without word for all words of a language."""
    def count(batches):
        for words, langs, own in _chunks(batches):
            found, place, n = np.unique(words.hashes, return_index=True, return_counts=True)
            totals = np.bincount(own[words.text], minlength=len(langs))
            names = pa.array(langs, pa.string())
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([names.take(pa.array(own[words.text[place]])), names]),
                pa.concat_arrays([pa.array(words.strings(place), pa.binary()).cast(pa.string()), pa.nulls(len(langs), pa.string())]),
                pa.array(np.concatenate([n, totals]))], ["lang", "word", "n"])

    counted = _texts(documents).mapInArrow(count, "lang string, word string, n bigint")
    counted = counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    return counted.filter((F.col("n") >= least) | F.col("word").isNull())


def _hashed(words: DataFrame) -> DataFrame:
    """Word counts with column `hash`, as `Words` has it."""
    def hashes(batches):
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch.column("word")):
                coded = batch.column("lang")[low:high].dictionary_encode()
                langs = _lang_hashes(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
                found = _with_lang(word_hashes(data, offsets[:-1], offsets[1:]), langs)
                yield pa.RecordBatch.from_arrays([batch.column("n")[low:high], pa.array(found.view(np.int64))], ["n", "hash"])

    return words.filter(F.col("word").isNotNull()).mapInArrow(hashes, "n bigint, hash bigint")


def _filter(hashed: DataFrame, size: int) -> np.ndarray:
    """A filter of 2**size bits, set where a hash of the DataFrame begins with the bit's number."""
    slot = F.shiftrightunsigned("hash", 64 - size)
    rows = hashed.groupBy((slot / 8).cast("int").alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1, CAST(shiftrightunsigned(hash, {64 - size}) % 8 AS INT))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (size - 3), np.uint8)
    bits[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return bits


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash has its bit in a filter."""
    slot = hashes >> np.uint64(64 - int(len(bits)).bit_length() - 2)
    return (bits[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0


def pairs(words: Words, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two frequent words follow each other within a piece, and the pair's hash."""
    at = np.flatnonzero(frequent[:-1] & frequent[1:] & (words.piece[:-1] == words.piece[1:]))
    return at, mixed(words.hashes[at] * np.uint64(3) + words.hashes[at + 1])


def frequent_pairs(documents: DataFrame, word_filter, least: int, shards: int) -> DataFrame:
    """Hashes of the pairs of words with at least `least` occurrences. A shard counts a range of hashes."""
    def spread(batches):
        for words, _, _ in _chunks(batches):
            found, n = np.unique(pairs(words, _passes(word_filter.value, words.hashes))[1], return_counts=True)
            shard = (found >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
            ends = np.flatnonzero(np.diff(shard.astype(np.int64), append=-1)) + 1
            slices = list(zip(np.append(0, ends), ends))
            yield pa.RecordBatch.from_arrays([
                pa.array(shard[ends - 1].astype(np.int64)), pa.array([found[a:b].tobytes() for a, b in slices], pa.binary()),
                pa.array([n[a:b].astype("<i4").tobytes() for a, b in slices], pa.binary())], ["shard", "hashes", "n"])

    def count(table: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint64)
        n = np.frombuffer(b"".join(table.column("n").to_pylist()), "<i4")
        order = np.argsort(hashes)
        first = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
        total = np.add.reduceat(n[order], first, dtype=np.int64)
        return pa.table({"hash": pa.array(hashes[order[first]][total >= least].view(np.int64))})

    sent = _texts(documents).mapInArrow(spread, "shard bigint, hashes binary, n binary")
    return sent.groupBy("shard").applyInArrow(count, "hash bigint")


def suffixes(words: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of up to LONGEST words that begin at some places, as places of their words (-1: none), and how often each occurs.

    A run goes on for as long as its next pair begins at one of the places, too.
    """
    joined = np.zeros(len(words.hashes) + LONGEST, bool)
    joined[at] = True
    used = np.flatnonzero(joined[:-1] | np.append(False, joined[:-2]))
    codes = np.full(len(joined), -1)
    _, place, codes[used] = np.unique(words.hashes[used], return_index=True, return_inverse=True)
    columns, going = [codes[at]], np.ones(len(at), bool)
    for k in range(1, LONGEST):
        going = going & joined[at + k - 1]
        columns.append(np.where(going, codes[at + k], -1))
    runs = np.stack(columns, 1)
    # Two words, then two pairs, share a number.
    halves = [np.unique((runs[:, k] << 32) + runs[:, k + 1] + 1, return_inverse=True)[1] for k in range(0, LONGEST, 2)]
    _, own, n = np.unique((halves[0] << 32) + halves[1], return_index=True, return_counts=True)
    return np.where(runs[own] >= 0, used[place][runs[own]], -1), n


def _route(hashes: np.ndarray, hot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By how many leading words a suffix travels, and their hash: two, and on past words that are all very frequent.

    A missing word counts as a word, so all suffixes that begin with the same words travel by as many.
    """
    length = np.full(len(hashes), 2)
    key = hashes[:, 0] * np.uint64(3) + mixed(hashes[:, 1])
    going = hot[:, 0] & hot[:, 1]
    for k in range(2, LONGEST):
        length[going] += 1
        key = np.where(going, key * np.uint64(3) + mixed(hashes[:, k]), key)
        going = going & hot[:, k]
    return length, mixed(key)


def quicksort_counts(suffixes: np.ndarray, n: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Frequent beginnings of suffixes: (number of words, a suffix that begins so, occurrences).

    `suffixes` has a row of word numbers for each distinct suffix (-1: no word)
    and `n` its occurrences. Each round splits all partitions about a pivot of
    their own; an equal part goes on to its next word.
    """
    rows, part, depth = np.arange(len(suffixes)), np.zeros(len(suffixes), np.int64), np.zeros(1, np.int64)
    while len(rows):
        key = suffixes[rows, depth[part]]
        pivot = np.empty(len(depth), key.dtype)
        pivot[part] = key  # an arbitrary one of its own keys
        side = np.sign(key - pivot[part]) + 1
        part = part * 3 + side
        total = np.bincount(part, n[rows], 3 * len(depth)).astype(np.int64)
        example = np.empty(len(total), np.int64)
        example[part] = rows
        deeper = np.repeat(depth, 3)
        deeper[1::3] += 1
        keep = total >= least
        equal = np.flatnonzero(keep[1::3] & (pivot >= 0)) * 3 + 1
        for words in np.unique(deeper[equal]):
            these = equal[deeper[equal] == words]
            yield int(words), example[these], total[these]
        keep[1::3] &= (pivot >= 0) & (deeper[1::3] < suffixes.shape[1])
        stay = keep[part]
        rows, part = rows[stay], (np.cumsum(keep) - 1)[part[stay]]
        depth = deeper[keep]


def phrase_counts(documents: DataFrame, words: DataFrame, least: int = LEAST, shard: int = SHARD) -> DataFrame:
    """Phrases of 2 to LONGEST words with at least `least` occurrences: (lang, phrase, a).

    `words` are the `word_counts`. No shard gets many suffixes that begin
    alike: where the leading words are all very frequent, the next one helps
    to choose the shard, and counts of the shorter phrases are added up.
    """
    sc = documents.sparkSession.sparkContext
    total = words.filter(F.col("word").isNull()).agg(F.sum("n")).first()[0] or 0
    shards = max(1, -(-total // shard))
    hashed = _hashed(words)
    # At most as many words as shards are that frequent.
    often = hashed.filter(F.col("n") >= -(-total // shards)) if shards > 1 else hashed.limit(0)
    hot = np.sort(often.toArrow().column("hash").to_numpy().view(np.uint64))
    word_filter = sc.broadcast(_filter(hashed, _WORD_BITS))
    shared = sc.broadcast((_filter(frequent_pairs(documents, word_filter, least, shards), _PAIR_BITS), hot))

    def spread(batches):
        pair_filter, hot = shared.value
        for words, langs, own in _chunks(batches):
            at, hashes = pairs(words, _passes(word_filter.value, words.hashes))
            runs, n = suffixes(words, at[_passes(pair_filter, hashes)])
            if not len(runs):
                continue
            hashes = np.where(runs >= 0, words.hashes[runs], np.uint64(0))
            length, key = _route(hashes, np.isin(hashes, hot))
            target = (key % np.uint64(shards)).astype(np.int64)
            order = np.argsort(target, kind="stable")
            ends = np.flatnonzero(np.diff(target[order], append=-1)) + 1
            out = []
            for low, high in zip(np.append(0, ends), ends):
                these = order[low:high]
                used, codes = np.unique(runs[these], return_inverse=True)
                codes = codes.reshape(-1, LONGEST) - (used[0] < 0)
                used = used[used >= 0]
                out.append((int(target[these[0]]), langs, own[words.text[used]].astype("<i4").tobytes(), b" ".join(words.strings(used)),
                            codes.astype("<i4").tobytes(), length[these].astype("i1").tobytes(), n[these].astype("<i4").tobytes()))
            yield pa.RecordBatch.from_pylist([dict(zip(layout.names, row)) for row in out], layout)

    layout = pa.schema([("shard", pa.int64()), ("langs", pa.list_(pa.string())), *[(c, pa.binary()) for c in ("lang", "words", "codes", "length", "n")]])

    def sort(table: pa.Table) -> pa.Table:
        numbers, names, texts, runs, lengths, counts = {}, [], [], [], [], []
        for row in table.to_pylist():
            # Words are numbered anew for the whole shard.
            langs = [row["langs"][i] for i in np.frombuffer(row["lang"], "<i4").tolist()]
            own = [numbers.setdefault(word, len(numbers)) for word in zip(langs, row["words"].split(b" "))]
            runs.append(np.append(own, -1).astype(np.int32)[np.frombuffer(row["codes"], "<i4")].reshape(-1, LONGEST))
            lengths.append(np.frombuffer(row["length"], "i1"))
            counts.append(np.frombuffer(row["n"], "<i4"))
        runs, lengths, counts = np.concatenate(runs), np.concatenate(lengths), np.concatenate(counts)
        known, found = list(numbers), []
        for size, example, n in quicksort_counts(runs, counts, least):
            # Shorter phrases than a suffix travelled by are counted in several shards.
            whole = (size >= lengths[example]) & (size > 1)
            found.append((runs[example[whole], :size], n[whole]))
        for size in range(2, LONGEST):
            part = lengths > size
            part &= runs[:, size - 1] >= 0
            beginnings, own = np.unique(runs[part, :size], axis=0, return_inverse=True)
            found.append((beginnings, np.bincount(own.ravel(), counts[part], len(beginnings)).astype(np.int64)))
        phrases = [[known[i] for i in row] for some, _ in found for row in some.tolist()]
        return pa.table({"lang": pa.array([p[0][0] for p in phrases], pa.string()),
                         "phrase": pa.array([b" ".join(w for _, w in p) for p in phrases], pa.binary()).cast(pa.string()),
                         "a": pa.array(np.concatenate([n for _, n in found]), pa.int64())})

    sent = _texts(documents).mapInArrow(
        spread, "shard bigint, langs array<string>, lang binary, words binary, codes binary, length binary, n binary")
    counted = sent.groupBy("shard").applyInArrow(sort, "lang string, phrase string, a bigint")
    return counted.groupBy("lang", "phrase").agg(F.sum("a").alias("a")).filter(F.col("a") >= least)


def _stretch(first, length):
    """Some words of the phrase, joined."""
    return F.array_join(F.slice("w", first, length), " ")


def collocations(phrases: DataFrame, words: DataFrame, top: int = TOP) -> DataFrame:
    """The best phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase is cut in two where that scores lowest: 2,000,000 times its
    occurrences over those of both parts, rounded down. Phrases that occur
    mostly within a longer one are left out.
    """
    split = phrases.withColumn("w", F.split("phrase", " "))
    size = F.size("w")
    within = F.filter(F.flatten(F.transform(F.sequence(F.lit(2), F.lit(LONGEST - 1)), lambda n: F.transform(
        F.sequence(F.lit(1), F.lit(LONGEST - 1)),
        lambda i: F.when((n < size) & (i + n - 1 <= size), _stretch(i, n))))), lambda p: p.isNotNull())
    longer = split.select("lang", F.explode(within).alias("phrase"), F.lit(None).cast("long").alias("a"), F.col("a").alias("longer"))
    own = phrases.select("lang", "phrase", "a", F.lit(None).cast("long").alias("longer"))
    kept = own.unionByName(longer).groupBy("lang", "phrase").agg(F.max("a").alias("a"), F.max("longer").alias("longer"))
    kept = kept.filter(F.col("longer").isNull() | (_INSIDE[1] * F.col("longer") < _INSIDE[0] * F.col("a")))

    parts = F.explode(F.flatten(F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.array(
        F.struct(k.alias("k"), F.lit(True).alias("left"), _stretch(F.lit(1), k).alias("part")),
        F.struct(k.alias("k"), F.lit(False).alias("left"), _stretch(k + 1, size - k).alias("part"))))))
    asked = kept.withColumn("w", F.split("phrase", " ")).select("lang", "phrase", "a", parts.alias("p")).select("lang", "phrase", "a", "p.*")
    counts = phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("n")).unionByName(
        words.filter(F.col("word").isNotNull()).select("lang", F.col("word").alias("part"), "n"))

    def count(k: int, left: bool):
        return F.max(F.when((F.col("k") == k) & (F.col("left") == left), F.col("n")))

    found = asked.join(counts, ["lang", "part"]).groupBy("lang", "phrase", "a").agg(
        *[count(k, left).alias(f"{'l' if left else 'r'}{k}") for k in range(1, LONGEST) for left in (True, False)])
    # Decimals, as the product may pass 64 bits.
    cuts = [F.when(F.col(f"l{k}").isNotNull(), F.struct(
        F.expr(f"CAST(a AS DECIMAL(20, 0)) * 2000000 div (l{k} + r{k})").alias("score"),
        F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))) for k in range(1, LONGEST)]
    scored = found.select("lang", "phrase", "a", F.array_min(F.array(*cuts)).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top)
    totals = words.filter(F.col("word").isNull()).select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    documents = read_table(spark, root, "documents")
    words = staged(word_counts(documents), "words")
    return collocations(staged(phrase_counts(documents, words), "phrases"), words)
