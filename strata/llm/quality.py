"""Score text quality with supervised subword embeddings.

A text's words and its runs of three and four bytes are hashed to rows of an
embedding table; their vectors are averaged and a softmax gives the class.
Table and output are learned together by stochastic gradient descent in
numpy, in one task, from a bounded sample of labelled texts. Scoring reads
every text whole: with two classes, an embedding row counts only through one
number, so a score is the mean of table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import session
from strata.llm.wordhash import int_lists, text_chunks, word_hashes, word_spans
from strata.sources.tables import read_table

BUCKETS = 1 << 18
WIDTH = 8
EPOCHS = 8
#: Labelled texts that the model is fitted on, at most; the sample goes by a hash of their ids.
SAMPLE = 6_000


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of features of some texts: buckets in text order, and where each text's begin, with the end.

    Words, whether a word repeats the one before it, and runs of 3 and 4 bytes.
    """
    starts, ends, first = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    repeated = np.zeros(len(words), np.int64)
    repeated[1:] = words[1:] == words[:-1]
    yield (words >> np.uint64(46)).astype(np.int64), first
    yield repeated, first
    wide = data.astype(np.uint32)
    for n, factor in ((3, 2654435761), (4, 2246822519)):
        runs = np.zeros(max(0, len(wide) - n + 1), np.uint32)
        for k in range(n):
            runs = (runs << np.uint32(8)) | wide[k: k + len(runs)]
        # Runs over the border of two texts are few; they count with the first.
        yield ((runs * np.uint32(factor)) >> np.uint32(14)).astype(np.int64), np.minimum(offsets, len(runs))


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the values of each text."""
    sums = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return sums[first[1:]] - sums[first[:-1]]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct features with their shares."""
    for batch in batches:
        for low, high, data, offsets in text_chunks(batch.column("text")):
            groups = list(features(data, offsets))
            ids, shares, ends = [], [], [0]
            for i in range(high - low):
                found, n = np.unique(np.concatenate([b[f[i]: f[i + 1]] for b, f in groups]), return_counts=True)
                ids.append(found.astype(np.int32))
                shares.append((n / max(1, n.sum())).astype(np.float32))
                ends.append(ends[-1] + len(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label")[low:high], int_lists(np.concatenate(ids), np.array(ends)), int_lists(np.concatenate(shares), np.array(ends))],
                ["label", "ids", "shares"])


def _fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row with the model: for each bucket what it adds to the log odds of class 1, and the bias."""
    parts = [f for f in frames if len(f)]
    rng = np.random.default_rng(3)
    table = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    out, bias = np.zeros((2, WIDTH), np.float32), np.zeros(2, np.float32)
    out[0], out[1] = -0.5, 0.5
    rows = [(int(y), np.asarray(i), np.asarray(s)) for f in parts for y, i, s in zip(f.label, f.ids, f.shares)]
    ones = sum(y for y, _, _ in rows)
    # Either class weighs the same in total.
    weight = [len(rows) / 2 / max(1, len(rows) - ones), len(rows) / 2 / max(1, ones)]
    steps, step = max(1, EPOCHS * len(rows)), 0
    for _ in range(EPOCHS):
        for k in rng.permutation(len(rows)):
            y, ids, shares = rows[k]
            rate = 1.0 * (1 - step / steps)
            step += 1
            mean = shares @ table[ids]
            logits = out @ mean + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[y] -= 1
            error *= min(weight[y], 5.0)
            change = out.T @ error
            out -= rate * 0.1 * np.outer(error, mean)
            bias -= rate * 0.01 * error
            # A bucket's share in one text is small, so its own step is large.
            table[ids] -= rate * 50.0 * np.outer(shares, change)
    yield pd.DataFrame({"odds": [(table @ (out[1] - out[0])).astype(np.float32).tobytes()], "bias": [float(bias[1] - bias[0])]})


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[bytes, float]:
    """Learn a model from documents (doc_id, text) and their labels (doc_id, label 0 or 1); other labels don't count.

    The sample is drawn among the labels of given documents, so that only its
    texts are read and moved. Without labelled texts the model scores every
    text near one half.
    """
    spark = documents.sparkSession
    known = labels.filter("label in (0, 1)").select(F.col("doc_id").alias("_id"), F.col("label").cast("int").alias("label"))
    known = known.join(documents.select("doc_id"), F.col("doc_id") == F.col("_id"), "left_semi")
    # At most `sample` rows: small whatever the tables hold.
    chosen = F.broadcast(known.orderBy(F.xxhash64("_id"), "_id").limit(sample))
    rows = documents.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_id")).select("label", "text")
    counted = rows.repartition(session.python_partitions(spark)).mapInArrow(
        _counts, "label int, ids array<int>, shares array<float>")
    model = counted.coalesce(1).mapInPandas(_fit, "odds binary, bias double").first()
    return bytes(model["odds"]), model["bias"]


def score(documents: DataFrame, model: tuple[bytes, float], name: str = "score") -> DataFrame:
    """The columns of `documents` and column `name`, the likelihood of class 1. A text without features scores as an even prior."""
    sc = documents.sparkSession.sparkContext
    shared = sc.broadcast(model)
    columns = documents.columns
    schema = documents.select("*", F.lit(0.0).alias(name)).schema

    def scored(batches):
        odds = np.frombuffer(shared.value[0], np.float32)
        for batch in batches:
            scores = np.empty(batch.num_rows)
            for low, high, data, offsets in text_chunks(batch.column("text")):
                total, n = np.zeros(high - low), np.zeros(high - low)
                for buckets, first in features(data, offsets):
                    total += _per_text(odds[buckets], first)
                    n += np.diff(first)
                scores[low:high] = 1 / (1 + np.exp(-np.clip(total / np.maximum(n, 1) + shared.value[1], -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*columns, name])

    return documents.mapInArrow(scored, schema)


def held_out(doc_id="doc_id"):
    """Whether a document's label is kept for tests: a third of them, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def quality_model(documents: DataFrame, labels: DataFrame) -> tuple[bytes, float]:
    """The model that `labels.quality` teaches, without the labels held out."""
    return train(documents, labels.filter(~held_out()).select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: (doc_id, held_out, score, predicted)."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score(documents, quality_model(documents, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def good_documents(documents: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that score at least `least`, with all their columns."""
    scored = score(documents, quality_model(documents, labels), "_quality")
    return scored.filter(F.col("_quality") >= least).select(*documents.columns)
