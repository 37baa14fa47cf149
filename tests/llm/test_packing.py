"""Packing of made-up documents, against the tokenizer itself and the least possible number of sequences."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import packing


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


ODD = ["a  b", " a", "a ", "", None, "a \n b  c  d", "x <|endoftext|> y  <|endoftext|>", "\n\n  x\t y 's don't 12 34", "a  b 　c  d",
       "\x1c \x1d x \x7f y", "Déjà-vu, l'été… 漢字 かな 🙂", "word " * 30_000, "x" * 20_000, "same", "same"]


def test_documents_come_back_whole(spark, tokenizer_json):
    rows = [(i, t, 7, "row") for i, t in enumerate(ODD * 3)] + [(None, "no id", 7, "row")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, length int, row string")
    found = packing.packed_documents(documents, tokenizer_json, capacity=512, group=40).collect()
    tokenizer, texts, fill = Tokenizer.from_str(tokenizer_json), {}, {}
    for r in sorted(found, key=lambda r: r.piece):
        ids = texts.setdefault(r.doc_id, [])
        assert r.start == len(ids) and r.length == len(r.ids) <= 512 and (r.piece == 0 or r.length == 512)
        ids += r.ids
        fill.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert texts == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END] for i, t, *_ in rows}
    for places in fill.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(places[-1]) <= 512


def test_few_sequences_and_reruns_agree(spark):
    rng = np.random.default_rng(5)
    lengths = [int(x) for x in rng.integers(1, 2049, 3000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "row bigint, length bigint")
    found = {tuple(r) for r in packing.pack(pieces).collect()}
    assert len({r[1] for r in found}) <= 1.02 * -(-sum(lengths) // 2048) + 1
    assert found == {tuple(r) for r in packing.pack(pieces.repartition(5)).collect()}


@pytest.mark.parametrize("low, high", [(300, 900), (400, 1100), (1, 60), (2048, 2048)])
def test_search_only_empties_bins(low, high):
    sizes = np.random.default_rng(low).integers(low, high + 1, 600)
    before = packing.best_fit(sizes, 2048)
    after = packing.local_search(sizes, before, 2048)
    fills = [np.bincount(b, sizes) for b in (before, after)]
    assert fills[1].max() <= 2048 and fills[1].sum() == sizes.sum()
    assert (fills[1] ** 2).sum() >= (fills[0] ** 2).sum() and (fills[1] > 0).sum() <= (fills[0] > 0).sum()


def test_search_exchanges_where_nothing_can_move():
    # 6+3 and 5+4 leave no room for the 1+1 of the third bin, until pieces are exchanged.
    sizes, bins = np.array([6, 2, 5, 3, 3, 1]), np.array([0, 0, 1, 1, 2, 2])
    assert len(set(packing.local_search(sizes, bins, 10).tolist())) == 2


def test_no_documents(spark, tokenizer_json):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.with_checksum(packing.packed_documents(none, tokenizer_json)).count() == 0
