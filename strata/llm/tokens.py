"""Store token ids in files compressed by a Re-Pair grammar, readable from any document on.

Texts are tokenized, each closed by an end id, and stored in the order of
doc_id. A file's row holds a block of documents: the most frequent pairs of
neighbouring ids were replaced by new ids until no pair was frequent, and the rules, the
lengths that they expand to and each document's first symbol are stored
beside the remaining symbols. No rule crosses the end of a document, so one
document can be decoded without the others.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata import session
from strata.llm.wordhash import int_lists, text_chunks, word_hashes, word_spans
from strata.sources.tables import read_table

END = 1
#: How often a pair must occur in a block to be replaced.
OFTEN = 8
#: Ids that a block holds before compression, unless a single document is longer.
BLOCK = 1 << 21
#: Slots of a worker's table of known words, as a power of two; half of them are used before it starts anew.
_TABLE = 22
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32
_LETTER = np.isin(np.arange(256), np.arange(97, 123))
_SIGN = np.isin(np.arange(256), [c for c in range(33, 127) if not chr(c).isalnum()])
FORMAT = ("part int, block int, doc_ids array<bigint>, id_at array<bigint>, symbol_at array<bigint>, "
          "first_rule bigint, rules binary, expands binary, width int, symbols binary")


def compress(ids: np.ndarray, ends: np.ndarray) -> dict:
    """The grammar of some documents' ids, whose ends are given: first_rule, rules, expands, symbols, symbol_at.

    Ids from `first_rule` on stand for the pair in that row of `rules`, and for
    as many ids as `expands` says.
    """
    base = int(ids.max(initial=0)) + 1
    symbols, rules, expands = ids.astype(np.uint32), np.empty((0, 2), np.uint32), np.empty(0, np.int64)
    last = np.zeros(len(ids), bool)
    last[ends - 1] = True
    # Symbols whose pair with the next one may be frequent: at first all, then those left over and those beside a new symbol.
    open_at = np.ones(len(ids), bool)
    while True:
        at, rule, found = _frequent_pairs(symbols, last, open_at)
        if not len(found):
            break
        new = np.stack([found >> np.uint64(32), found & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        symbols[at] = base + len(rules) + rule
        last[at] = last[at + 1]
        open_at[at], open_at[np.maximum(at, 1) - 1] = True, True
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, last, open_at = symbols[kept], last[kept], open_at[kept]
        expands = np.concatenate([expands, _lengths(new, base, expands).sum(1)])
        rules = np.concatenate([rules, new])
    return {"first_rule": base, "rules": rules, "expands": expands.astype(np.uint32), "symbols": symbols,
            "symbol_at": np.concatenate(([0], np.flatnonzero(last) + 1))}


def _frequent_pairs(symbols: np.ndarray, last: np.ndarray, open_at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places to replace, the number of each one's pair, and those pairs; none once no pair occurs OFTEN times.

    Where pairs overlap, the more frequent one is replaced; the most frequent
    of all is replaced everywhere. Leaves open only the places of frequent pairs.
    """
    at = np.flatnonzero(open_at[:-1] & ~last[:-1])
    pairs = (symbols[at].astype(np.uint64) << np.uint64(32)) | symbols[at + 1]
    # In a row of one symbol, every other pair counts.
    same = np.flatnonzero((pairs[1:] == pairs[:-1]) & (np.diff(at) == 1)) + 1
    run = np.flatnonzero(np.diff(same, prepend=-2) != 1)
    free = np.ones(len(at), bool)
    free[same[(np.arange(len(same)) - np.repeat(run, np.diff(run, append=len(same)))) % 2 == 0]] = False
    # Counted first by hash, then exactly for the pairs that may be frequent.
    slots = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)
    free &= (np.bincount(slots, minlength=1 << 20) >= OFTEN)[slots]
    at, pairs, slots = at[free], pairs[free], slots[free]
    found, n = np.unique(pairs, return_counts=True)
    found, n = found[n >= OFTEN], n[n >= OFTEN]
    if not len(found):
        return at[:0], at[:0], found
    # A pair's number is looked up by its hash; those that share one with another pair are searched.
    number = np.zeros(1 << 20, np.int32)
    number[((found * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)] = np.arange(len(found))
    rule = number[slots]
    off = np.flatnonzero(found[rule] != pairs)
    rule[off] = np.minimum(np.searchsorted(found, pairs[off]), len(found) - 1)
    often = found[rule] == pairs
    at, rule = at[often], rule[often]
    open_at[:] = False
    open_at[at] = True
    rank = np.empty(len(found), np.int64)
    rank[np.argsort(n, kind="stable")] = np.arange(1, len(found) + 1)
    ranks, beside = rank[rule], np.diff(at) == 1
    best = np.ones(len(at), bool)
    best[1:] &= ~beside | (ranks[1:] > ranks[:-1])
    best[:-1] &= ~beside | (ranks[:-1] > ranks[1:])
    at, rule = at[best], rule[best]
    used = np.bincount(rule, minlength=len(found)) >= OFTEN
    at, rule = at[used[rule]], rule[used[rule]]
    return at, (np.cumsum(used) - 1)[rule], found[used]


def _lengths(symbols: np.ndarray, base: int, expands: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for."""
    out = np.ones(symbols.shape, np.int64)
    out[symbols >= base] = expands[symbols[symbols >= base] - base]
    return out


def expand(symbols: np.ndarray, rules: np.ndarray, base: int, expands: np.ndarray) -> np.ndarray:
    """The ids that some symbols stand for."""
    full = np.arange(base, base + len(rules), dtype=np.uint32)
    while len(at := np.flatnonzero(full >= base)):
        used = full[at] - base
        full = np.repeat(full, 1 + (full >= base))
        at += np.arange(len(at))
        full[at], full[at + 1] = rules[used, 0], rules[used, 1]
    # Each symbol's ids are a piece of the expanded rules, or itself.
    lengths = _lengths(symbols, base, expands)
    start, ruled = len(full) + np.arange(len(symbols)), symbols >= base
    start[ruled] = (np.cumsum(expands, dtype=np.int64) - expands)[symbols[ruled] - base]
    before = np.cumsum(lengths) - lengths
    return np.concatenate([full, symbols.astype(np.uint32)])[np.arange(lengths.sum()) + np.repeat(start - before, lengths)]


class WordIds:
    """Token ids of texts, word by word.

    The tokenizer never joins characters over white space, so a text's ids are
    those of its words in a row. Words seen before are found by their 64-bit
    hash in an open table and aren't tokenized again.
    """

    def __init__(self, tokenizer_json: str):
        # Spark runs a worker on every core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self._forget(1 << _TABLE)

    def _forget(self, slots: int) -> None:
        self.keys, self.places = np.zeros(slots, np.uint64), np.zeros(slots, np.int32)
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Where each hash is, or the free slot where its search ends."""
        mask = np.int64(len(self.keys) - 1)
        at = (hashes >> np.uint64(20)).astype(np.int64) & mask
        off = np.flatnonzero((self.keys[at] != hashes) & (self.keys[at] != 0))
        while len(off):
            at[off] = (at[off] + 1) & mask
            off = off[(self.keys[at[off]] != hashes[off]) & (self.keys[at[off]] != 0)]
        return at

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        coded = [e.ids for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        places = np.arange(len(self.ends) - 1, len(self.ends) - 1 + len(words), dtype=np.int32)
        self.ids = np.concatenate([self.ids, np.fromiter((i for c in coded for i in c), np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)))])
        while len(hashes):
            at = self._slots(hashes)
            self.keys[at], self.places[at] = hashes, places
            # Of new words that end at one free slot, only the last has got it.
            lost = self.keys[at] != hashes
            hashes, places = hashes[lost], places[lost]

    def cut(self, data: np.ndarray, raw: bytes, offsets: np.ndarray) -> tuple[np.ndarray, bytes, np.ndarray, np.ndarray, np.ndarray]:
        """Texts in the form to tokenize, as an array and as bytes, their words' starts and ends, and each text's first word."""
        starts, ends, first = word_spans(data, offsets)
        if b"<|" not in raw:
            # No special token can be cut: capitals are small, and words end before ASCII punctuation, as in the tokenizer.
            data = _SMALL[data]
            raw = data.tobytes()
            cuts = 1 + np.flatnonzero(_LETTER[data[:-1]] & _SIGN[data[1:]])
            cuts = np.setdiff1d(cuts, offsets, assume_unique=False)
            starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
            first = np.searchsorted(starts, offsets)
        return data, raw, starts, ends, first

    def encode(self, data: np.ndarray, offsets: np.ndarray, end: int = END) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts with `end` after each, and where each text's begin, with the end."""
        data, raw, starts, ends, first = self.cut(data, data.tobytes(), offsets)
        hashes = word_hashes(data, starts, ends) | np.uint64(1)
        at = self._slots(hashes)
        if len(new := np.flatnonzero(self.keys[at] != hashes)):
            if 2 * (len(self.ends) + len(new)) > len(self.keys):
                self._forget(max(1 << _TABLE, 1 << (4 * len(hashes)).bit_length()))
                new = np.arange(len(hashes))
            found, own = np.unique(hashes[new], return_index=True)
            self._learn(found, [raw[starts[i]: ends[i]].decode() for i in new[own].tolist()])
            at = self._slots(hashes)
        place = self.places[at]
        lengths = self.ends[place + 1] - self.ends[place]
        before = np.concatenate(([0], np.cumsum(lengths)))
        firsts = before[first] + np.arange(len(first))
        out, body = np.full(firsts[-1], end, np.uint32), np.ones(firsts[-1], bool)
        body[firsts[1:] - 1] = False
        out[body] = self.ids[np.arange(before[-1]) + np.repeat(self.ends[place] - before[:-1], lengths)]
        return out, firsts


@lru_cache(1)
def word_ids(tokenizer_json: str) -> WordIds:
    """A worker's table, which outlives its tasks."""
    return WordIds(tokenizer_json)


def _block(part: int, number: int, doc_ids: list, pieces: list[np.ndarray], firsts: list[np.ndarray], before: int) -> pa.RecordBatch:
    """One row of a file."""
    ends = np.cumsum(np.concatenate([np.diff(f) for f in firsts]))
    made = compress(np.concatenate(pieces), ends)
    width = 2 if int(made["symbols"].max()) < 1 << 16 else 4
    row = [part, number, doc_ids, before + np.concatenate(([0], ends)), made["symbol_at"], made["first_rule"],
           made["rules"].tobytes(), made["expands"].tobytes(), width, made["symbols"].astype(f"<u{width}").tobytes()]
    types = [pa.int32(), pa.int32(), *[pa.list_(pa.int64())] * 3, pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], [x.split()[0] for x in FORMAT.split(", ")])


def write_token_files(documents: DataFrame, path: str, tokenizer_json: str, block: int = BLOCK) -> None:
    """Write the ids of all documents to `path`, in ascending order of doc_id over files and blocks.

    A null text is empty and gives the end id alone; equal doc_ids stand in any order.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number, before, size = TaskContext.get().partitionId(), 0, 0, 0
        words, doc_ids, pieces, ends = word_ids(shared.value), [], [], []
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch.column("text")):
                ids, firsts = words.encode(data, offsets)
                doc_ids += batch.column("doc_id")[low:high].to_pylist()
                pieces, ends, size = [*pieces, ids], [*ends, firsts], size + len(ids)
                if size >= block:
                    yield _block(part, number, doc_ids, pieces, ends, before)
                    number, before, size, doc_ids, pieces, ends = number + 1, before + size, 0, [], [], []
        if doc_ids:
            yield _block(part, number, doc_ids, pieces, ends, before)

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange(session.python_partitions(spark), "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, FORMAT).write.option("compression", "zstd").parquet(path)


def _symbols(row: dict) -> np.ndarray:
    return np.frombuffer(row["symbols"], f"<u{row['width']}")


def _ids(row: dict, first: int, end: int) -> np.ndarray:
    """The ids of a block's documents from `first` to before `end`; no other document is decoded."""
    rules = np.frombuffer(row["rules"], np.uint32).reshape(-1, 2)
    return expand(_symbols(row)[row["symbol_at"][first]: row["symbol_at"][end]], rules, row["first_rule"],
                  np.frombuffer(row["expands"], np.uint32))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """All stored documents: (doc_id, part, start, ids), where start counts the ids before it in its part."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            for low in range(0, len(row["doc_ids"]), 256):
                high = min(low + 256, len(row["doc_ids"]))
                at = np.array(row["id_at"][low: high + 1])
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"][low:high], pa.int64()), pa.array(np.full(high - low, row["part"], np.int32)),
                    pa.array(at[:-1]), int_lists(_ids(row, low, high).astype(np.int32), at - at[0])], ["doc_id", "part", "start", "ids"])

    return spark.read.schema(FORMAT).parquet(path).mapInArrow(decode, "doc_id bigint, part int, start bigint, ids array<int>")


def token_sums(spark: SparkSession, path: str) -> DataFrame:
    """Place, length and checksum of every stored document: (doc_id, start, n_tokens, ids_crc32)."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids, at = _ids(row, 0, len(row["doc_ids"])).astype("<u4"), np.array(row["id_at"])
            own = at - at[0]
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(np.full(len(own) - 1, row["part"], np.int32)), pa.array(at[:-1]),
                pa.array(np.diff(at)), pa.array([zlib.crc32(ids[a:b]) for a, b in zip(own, own[1:])], pa.int64())],
                ["doc_id", "part", "own_start", "n_tokens", "ids_crc32"])

    files = spark.read.schema(FORMAT).parquet(path)
    parts = files.groupBy(F.col("part").alias("_part")).agg(F.max(F.element_at("id_at", -1)).alias("n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))  # one row a file
    sums = files.mapInArrow(summed, "doc_id bigint, part int, own_start bigint, n_tokens bigint, ids_crc32 bigint")
    return sums.join(parts, F.col("part") == F.col("_part")).select(
        "doc_id", (F.col("before") + F.col("own_start")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenize every document, write the token files and read them back: place, length and checksum of each document's ids.

    `tokenizer` is a tokenizers file; by default the word BPE in TOKENIZER_DIR.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    path = session.new_run_dir(spark, "tokens")
    write_token_files(read_table(spark, root, "documents"), path, model)
    return token_sums(spark, path)
