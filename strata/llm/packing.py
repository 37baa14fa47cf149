"""Pack tokenized documents into training sequences of a fixed length, as few as possible.

Texts are tokenized and closed by an end id; only documents longer than a
sequence are cut. Pieces are dealt evenly to groups, and each group is packed
by best fit, largest piece first. Then a local search works on the sequences
that aren't full: it moves a piece, exchanges one for one or two for one,
always so that the sum of squared fills grows. That fills full sequences
further and drains the emptiest ones until they are gone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import staged
from strata.llm.tokens import WordIds
from strata.llm.wordhash import int_lists, text_chunks
from strata.sources.tables import read_table

CAPACITY = 2048
END = 0
#: Pieces packed together in one task. A group wastes about one sequence, so larger ones hardly pack better.
GROUP = 20_000
#: Largest pieces of a draining sequence that a step tries in pairs.
_PAIRED = 12
#: First bytes of characters that are never white space.
_SOLID = np.array([32 < b < 128 or 0xC3 <= b < 0xE0 or b > 0xE3 for b in range(256)])
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_SIGN = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])


class SpacedIds(WordIds):
    """Token ids by a byte-level BPE whose split pattern joins a word only with the space before it.

    A space before a visible character always begins a new part there, and so
    does an ASCII sign after a letter: the ids of a text are those of its
    stretches between such places, in a row.
    """

    def cut(self, data, raw, offsets):
        begins = np.zeros(len(data) + 1, bool)
        if b"<|" not in raw:  # else white space before a special token may count as the text's last
            begins[:-2] = (data[:-1] == 32) & _SOLID[data[1:]]
            begins[1:-1] |= _LETTER[data[:-1]] & _SIGN[data[1:]]
        begins[offsets] = True
        starts = np.flatnonzero(begins[:-1])
        return data, raw, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)


@lru_cache(1)
def spaced_ids(tokenizer_json: str) -> SpacedIds:
    """A worker's table of known stretches, which outlives its tasks."""
    return SpacedIds(tokenizer_json)


def cut_pieces(firsts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of documents whose ids begin at `firsts`: (document, number in it, first id in it).

    All but a document's first piece are full.
    """
    lengths = np.diff(firsts)
    number = -(-lengths // capacity)
    document = np.repeat(np.arange(len(lengths)), number)
    piece = np.arange(len(document)) - np.repeat(np.cumsum(number) - number, number)
    start = piece * capacity - np.where(piece > 0, (number * capacity - lengths)[document], 0)
    return document, piece, start


def tokenized(documents: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents: (doc_id, piece, start, length, ids). A null text is empty and gives the end id alone."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = spaced_ids(shared.value)
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch.column("text")):
                ids, firsts = known.encode(data, offsets, END)
                document, piece, start = cut_pieces(firsts, capacity)
                at = np.append(firsts[document] + start, len(ids))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[low:high].take(pa.array(document)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(np.diff(at)), int_lists(ids.astype(np.int32), at)], ["doc_id", "piece", "start", "length", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id bigint, piece int, start bigint, length bigint, ids array<int>")


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: largest first, each into the fullest bin that takes it."""
    bins, free, room = np.empty(len(sizes), np.int64), [[] for _ in range(capacity + 1)], 0
    made = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = room >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            own = free[left].pop()
            if not free[left]:
                room ^= 1 << left
        else:
            left, own, made = capacity, made, made + 1
        bins[i] = own
        if left > size:
            free[left - size].append(own)
            room |= 1 << (left - size)
    return bins


def _step(sizes: np.ndarray, bins: np.ndarray, fill: np.ndarray, source: int, capacity: int) -> bool:
    """One change that moves load from `source` to another bin and raises the sum of squared fills; False if there is none.

    Offers are tried from the largest piece down, then pairs; another bin takes
    an offer for nothing or for one smaller piece of its own.
    """
    own = np.flatnonzero(bins == source)
    own = own[np.argsort(-sizes[own], kind="stable")]
    offers = [[i] for i in own[np.sort(np.unique(-sizes[own], return_index=True)[1])]]
    offers += [[i, j] for n, i in enumerate(own[:_PAIRED]) for j in own[:n]]
    level = fill[bins]
    level[own] = capacity  # the source trades with others only
    for offer in offers:
        size = sizes[offer].sum()
        takers = np.where((fill + size <= capacity) & (fill > 0), fill, -1)
        takers[source] = -1
        if len(offer) == 1 and takers.max() >= 0:
            target, more = takers.argmax(), size
        else:
            more = size - sizes
            gain = np.where((more > 0) & (level + more <= capacity), more * (level - fill[source] + more), 0)
            k = gain.argmax()
            if gain[k] <= 0:
                continue
            target, more = bins[k], more[k]
            bins[k] = source
        bins[offer] = target
        fill[target] += more
        fill[source] -= more
        return True
    return False


def local_search(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Drain the emptiest bins into others, as long as the room there could take what they hold."""
    bins, fill = bins.copy(), np.bincount(bins, sizes).astype(np.int64)
    stuck = np.zeros(len(fill), bool)
    while True:
        open_ = np.flatnonzero((fill > 0) & (fill < capacity) & ~stuck)
        if not len(open_):
            return bins
        source = open_[np.argmin(fill[open_])]
        if (capacity - fill[fill > 0]).sum() - (capacity - fill[source]) < fill[source]:
            return bins
        while fill[source] and _step(sizes, bins, fill, source, capacity):
            pass
        stuck[source] = True


def pack(pieces: DataFrame, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """Place pieces (row, length) in sequences: (row, sequence_id, offset), with `row` unique and no length above `capacity`.

    Rows are dealt to groups of about `group` by a hash, so that each group
    has the same mix of lengths.
    """
    groups = max(1, -(-pieces.count() // group))

    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("row", ignore_index=True)
        sizes = frame.length.to_numpy(np.int64)
        bins = local_search(sizes, best_fit(sizes, capacity), capacity)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        new = np.diff(bins[order], prepend=-1) != 0
        offset = before - np.repeat(before[new], np.diff(np.flatnonzero(new), append=len(order)))
        return pd.DataFrame({"row": frame.row.to_numpy()[order], "offset": offset,
                             "sequence_id": (np.int64(frame.part.iloc[0]) << 32) + bins[order]})

    dealt = pieces.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("part"))
    return dealt.groupBy("part").applyInPandas(packed, "row bigint, sequence_id bigint, offset bigint")


def packed_documents(documents: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """All pieces with their ids and places: (doc_id, piece, start, length, ids, sequence_id, offset).

    The ids of a sequence are those of its pieces in the order of `offset`.
    """
    rows = tokenized(documents, tokenizer_json, capacity).withColumn("row", F.monotonically_increasing_id())
    pieces = staged(rows, "pieces")
    return pieces.join(pack(pieces.select("row", "length"), capacity, group), "row").drop("row")


def with_checksum(pieces: DataFrame) -> DataFrame:
    """`ids` replaced by ids_crc32, the checksum of the ids as little-endian 32-bit integers."""
    columns = [c for c in pieces.columns if c != "ids"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
            sums = pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], sums], [*columns, "ids_crc32"])

    return pieces.mapInArrow(summed, pieces.select(*columns, F.lit(0).cast("long").alias("ids_crc32")).schema)


def document_packing(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Pack every document; returns each piece's place and checksum.

    `tokenizer` is a tokenizers file; by default the byte-level BPE in TOKENIZER_DIR.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        model = file.read()
    return with_checksum(packed_documents(read_table(spark, root, "documents"), model))
