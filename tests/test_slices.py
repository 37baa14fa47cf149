"""Results for documents are handed over few at a time, however many a batch brings."""

import pandas as pd
import pyarrow as pa

from strata import session
from strata.functions import udfs


def test_a_batch_is_worked_through_in_slices():
    made = []

    def make(docs):
        made.append(len(docs))
        return docs

    slices = udfs._in_slices(iter([pd.Series(range(3 * udfs.SLICE + 1)), pd.Series([7])]), make)
    first = next(slices)
    assert made == [udfs.SLICE]
    assert pd.concat([first, *slices]).tolist() == [*range(3 * udfs.SLICE + 1), 7]
    assert made == [udfs.SLICE] * 3 + [1, 1]


def test_a_worker_gets_few_large_documents_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    docs = session.prepare(spark).range(0, 3000, 1, 1).selectExpr("repeat('x', 10000) AS doc")
    got = docs.mapInArrow(sizes, "rows bigint, bytes bigint").collect()
    assert sum(r["rows"] for r in got) == 3000
    assert max(r["bytes"] for r in got) < 2 * session.BATCH_BYTES
