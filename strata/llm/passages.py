"""Remove passages that occurred before, exactly, found by full-text indexes over shards of the corpus.

A window is a run of words of one document. It belongs to the shard of its
anchor, the run of a few words in it that a hash puts first; equal windows
have equal anchors, so one shard sees them all. Only windows whose anchor
occurs more than once are sent. A shard builds a compressed index of its
words, streams its texts through it by backward search, and reports the
windows that also start earlier.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import session
from strata.llm.common import staged
from strata.llm.fmindex import FMIndex
from strata.llm.wordhash import int_lists, run_hashes, text_chunks, word_hashes, word_spans
from strata.sources.tables import read_table

WINDOW = 20
#: Words in an anchor.
ANCHOR = 6
#: An anchor with more occurrences stands in common phrases; its windows are sent one by one, by all their words.
COMMON = 5_000
#: Words in one index, about, and windows in a piece of text.
SHARD_WORDS = 400_000
_PIECE = 256


def cut(words: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Cut texts into pieces of windows with one anchor: text, first window, number of windows, anchor, and whether that occurs in the piece again.

    `words` are the hashed words of some texts and `first` says where each text's begin, with the end.
    """
    size = min(ANCHOR, window)
    hashes = run_hashes(words, size)
    least, width = hashes, 1
    while width < window - size + 1:  # the smallest hash of the runs in each window
        shift = min(width, window - size + 1 - width)
        least = np.minimum(least[:-shift], least[shift:]) if len(least) > shift else least[:0]
        width += shift
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(least)]
    valid = np.flatnonzero(np.arange(len(least)) + window <= first[text + 1])
    if not len(valid):
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64), np.empty(0, bool))
    least, text = least[valid], text[valid]
    new = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (text[1:] != text[:-1]))))
    runs = np.diff(new, append=len(valid))
    if runs.max() > _PIECE:
        parts = -(-runs // _PIECE)
        place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        new = np.repeat(new, parts) + place * _PIECE
        runs = np.diff(new, append=len(valid))
    # The anchor's places: where a window starts with it, and among the last window's words.
    places = np.add.reduceat(hashes[valid] == least, new)
    for k in range(window - size):
        places += hashes[valid[new] + runs + k] == least[new]
    return text[new], valid[new] - first[text[new]], runs, least[new], places > 1


def _hashed(column) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for low, high, data, offsets in text_chunks(column):
        starts, ends, first = word_spans(data, offsets)
        yield low, high, word_hashes(data, starts, ends), first


def _anchors(window: int):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, words, first in _hashed(batch.column("text")):
                text, _, _, anchor, again = cut(words, first, window)
                text, anchor = np.repeat(text, 1 + again), np.repeat(anchor, 1 + again)
                ends = np.searchsorted(text, np.arange(high - low + 1))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[low:high], int_lists(anchor.view(np.int64), ends)], ["doc_id", "anchors"])
    return anchors


def _packed(words: np.ndarray) -> bytes:
    """The lower 48 bits of each hashed word: enough to tell windows apart."""
    return words.view("<u2").reshape(-1, 4)[:, :3].tobytes()


def _unpacked(held: bytes) -> np.ndarray:
    parts = np.frombuffer(held, "<u2").reshape(-1, 3).astype(np.uint64)
    return parts[:, 0] | parts[:, 1] << np.uint64(16) | parts[:, 2] << np.uint64(32)


def _pieces(window: int):
    """Pieces of text whose anchor occurs elsewhere, from documents in ascending order of doc_id.

    Of equal pieces in one task only the first has its words sent; the others
    come as the bare number of their windows, which all repeat earlier ones.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            wanted = [batch.column(c) for c in ("repeated", "common")]
            for low, high, words, first in _hashed(batch.column("text")):
                text, start, n, anchor, _ = cut(words, first, window)
                ends, out = np.searchsorted(text, np.arange(high - low + 1)), []
                for i, doc_id in enumerate(batch.column("doc_id")[low:high].to_pylist()):
                    own = anchor[ends[i]: ends[i + 1]].view(np.int64)
                    repeated, common = (ends[i] + np.flatnonzero(np.isin(own, w[low + i].values.to_numpy())) for w in wanted)
                    spans = [(int(anchor[k]), int(start[k]), int(n[k])) for k in repeated.tolist()]
                    spans += [(None, int(start[k]) + j, 1) for k in common.tolist() for j in range(n[k])]
                    for key, at, windows in spans:
                        held = words[first[i] + at: first[i] + at + windows + window - 1]
                        key = int(run_hashes(held, window)[0]) if key is None else key
                        mark = hash((key, held := _packed(held)))
                        if mark in sent:
                            # Any shard may pass it on.
                            key, held = (key + doc_id * 0x9E3779B97F4A7C15 + at) & (1 << 64) - 1, windows.to_bytes(2, "little")
                        sent.add(mark)
                        out.append((key, doc_id, at, held))
                    if len(sent) > 1_000_000:
                        sent.clear()
                columns = list(zip(*out)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(np.array(columns[0], np.uint64).view(np.int64)), pa.array(columns[1], pa.int64()),
                                                  pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.binary())], ["anchor", "doc_id", "start", "words"])
    return pieces


def _repeats(window: int):
    """Runs of words (doc_id, start, end) covered by windows that also start earlier, from pieces by anchor, doc_id and start."""
    def search(rows: list[tuple]) -> pa.RecordBatch:
        spans = [(doc_id, at, at + int.from_bytes(held, "little") + window - 1) for _, doc_id, at, held in rows if len(held) == 2]
        columns = [np.array([x[i] for x in spans], np.int64) for i in range(3)]
        if rows := [r for r in rows if len(r[3]) > 2]:
            lengths = np.array([len(r[3]) // 6 for r in rows])
            words = _unpacked(b"".join(r[3] for r in rows))
            index = FMIndex(words, lengths, window)
            part, at, earliest = index.matches(words, lengths)
            again = earliest != index.starts[part] + at
            # Neighbouring windows make one run.
            place = np.sort(part[again] * (1 << 32) + at[again])
            new = np.flatnonzero(np.diff(place, prepend=-2) != 1)
            last = np.append(new[1:], len(place))[: len(new)] - 1
            part, low, high = place[new] >> 32, place[new] & 0xFFFFFFFF, place[last] & 0xFFFFFFFF
            start = np.array([r[2] for r in rows])[part]
            found = [np.array([r[1] for r in rows])[part], start + low, start + high + window]
            columns = [np.concatenate(x) for x in zip(columns, found)]
        return pa.RecordBatch.from_arrays([pa.array(columns[0]), *[pa.array(x.astype(np.int32)) for x in columns[1:]]], ["doc_id", "start", "end"])

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > SHARD_WORDS and row[0] != last:
                    yield search(held)
                    held, size = [], 0
                held.append(row)
                size, last = size + len(row[3]) // 6, row[0]
        if held:
            yield search(held)
    return repeats


def repeated_spans(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Runs of words to remove from documents of unique ids: (doc_id, spans), spans being array<struct<start, end>>.

    A word is removed if a window of `window` words that covers it also starts
    earlier: in a smaller doc_id, or before in the same document. Documents
    without such words, with fewer words or without an id have no row.
    """
    spark = documents.sparkSession
    texts = _known(documents)
    anchored = staged(texts.mapInArrow(_anchors(window), "doc_id bigint, anchors array<bigint>"), "anchors")
    anchored = anchored.select("doc_id", F.explode("anchors").alias("anchor"))
    counts = anchored.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1")
    wanted = anchored.join(counts, "anchor").groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_set(F.when(F.col("n") <= COMMON, F.col("anchor"))).alias("repeated"),
        F.collect_set(F.when(F.col("n") > COMMON, F.col("anchor"))).alias("common"))
    held = texts.join(wanted, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "repeated", "common").sortWithinPartitions("doc_id")
    pieces = held.mapInArrow(_pieces(window), "anchor bigint, doc_id bigint, start int, words binary")
    pieces = pieces.repartition(session.python_partitions(spark), "anchor").sortWithinPartitions("anchor", "doc_id", "start")
    found = pieces.mapInArrow(_repeats(window), "doc_id bigint, start int, end int")
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their spans: the words left, joined by one space."""
    for batch in batches:
        for low in range(0, batch.num_rows, 256):
            some = batch.slice(low, 256)
            texts, words, removed = [], [], []
            for text, spans in zip(some.column("text").to_pylist(), some.column("spans")):
                own = (text or "").encode().split()
                words.append(len(own))
                if spans.is_valid:
                    starts, ends = (spans.values.field(i).to_numpy() for i in (0, 1))
                    depth = np.bincount(starts, minlength=len(own) + 1) - np.bincount(ends, minlength=len(own) + 1)
                    own = list(compress(own, (np.cumsum(depth) == 0).tolist()))
                removed.append(words[-1] - len(own))
                texts.append(b" ".join(own))
            yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(words, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def without_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document without the passages that occurred before: (doc_id, n_words, n_removed, text). A null text is empty."""
    spans = repeated_spans(documents, window).withColumnRenamed("doc_id", "_id")
    # Both joins take the texts in the same way, so that they are shuffled once.
    joined = _known(documents).join(spans, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "spans")
    others = documents.filter("doc_id is null").select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    return joined.unionByName(others).mapInArrow(_kept, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def _known(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", "text").filter("doc_id is not null")


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document keeps and loses, with a digest of those kept."""
    kept = without_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
