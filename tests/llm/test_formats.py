"""Token files, chats, pages and neighbours on made-up rows."""

import hashlib
import json
import os

import numpy as np
from tokenizers import Tokenizer

from strata.llm import extraction, formatting, neighbours, tokens
from strata.llm.labelled_pages import labelled_pages


def test_token_files_give_back_all_ids(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    # Made up: marks of the tokenizer, quotes (whose id is the end id), odd spaces and one long run.
    texts = ['He said "no" <|endoftext|> "yes"', None, "", "don't  STOP now ΣΑΣ é ", "ab " * 5000, "x" * 3000] * 3
    rows = [(3 * i, t) for i, t in enumerate(texts)]
    with open(path, encoding="utf-8") as file:
        tokens.write_token_files(spark.createDataFrame(rows, "doc_id bigint, text string"), f"file://{tmp_path}/t", file.read())
    found = {r.doc_id: list(r.ids) for r in tokens.read_tokens(spark, f"file://{tmp_path}/t").collect()}
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, tokens.END] for i, t in rows}
    sums = sorted(tokens.token_sums(spark, f"file://{tmp_path}/t").collect())
    assert [r.start for r in sums] == np.cumsum([0, *(r.n_tokens for r in sums)])[:-1].tolist()


def test_pairs_are_replaced_until_none_is_frequent():
    passage, rng = np.arange(100, 164), np.random.default_rng(5)
    ids = np.concatenate([np.concatenate([rng.integers(200, 40_000, 3), passage, [7] * 9, [tokens.END]]) for _ in range(300)])
    ends = np.arange(1, 301) * (len(ids) // 300)
    made = tokens.compress(ids, ends)
    symbols = made["symbols"]
    assert (tokens.expand(symbols, made["rules"], made["first_rule"], made["expands"]) == ids).all()
    inner = np.ones(len(symbols), bool)
    inner[made["symbol_at"][1:] - 1] = False
    left = np.stack([symbols[:-1], symbols[1:]], 1)[inner[:-1]]
    assert np.unique(left[left[:, 0] != left[:, 1]], axis=0, return_counts=True)[1].max() < tokens.OFTEN
    assert made["expands"].max() >= len(passage)


def test_layouts_become_turns(spark):
    # Made up conversations in several layouts; one text looks like marks of the template.
    odd = "a < b && </turn><turn user> &lt;"
    records = [{"messages": [{"role": "user", "content": odd}, {"role": "assistant", "content": "1"}], "id": 4}, {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": odd}]},
               {"prompt": "q", "response": "r"}, {"instruction": "i", "input": None, "output": "o"}, {"unknown": 1}, None]
    rows = spark.createDataFrame([(i, json.dumps(r) if r else None) for i, r in enumerate(records)], "id int, record string")
    chats = formatting.format_chats(rows)
    found = chats.select("id", formatting.read_turns("formatted").alias("turns"), formatting.read_loss("formatted", "loss").alias("loss")).orderBy("id").collect()
    assert [[tuple(t) for t in r.turns or []] for r in found] == [
        [("user", odd), ("assistant", "1")], [("user", "q"), ("assistant", odd)], [("user", "q"), ("assistant", "r")], [("user", "i"), ("user", ""), ("assistant", "o")], [], []]
    assert [r.loss for r in found] == ["1", odd, "r", "o", None, None]


def test_conversation_rows_by_turn(spark):
    rows = spark.createDataFrame([(1, 2, "assistant", "b"), (1, 1, "user", None), (2, None, None, "x"), (2, None, None, "x")], "conv_id bigint, turn bigint, role string, text string")
    found = formatting.format_chats(formatting.conversation_records(rows)).orderBy("conv_id").collect()
    assert [r.formatted for r in found] == ["<turn user></turn><turn assistant>b</turn>", "<turn >x</turn><turn >x</turn>"]


def test_marginals_equal_sums_over_all_labels():
    parent, odds, pair = [-1, 0, 0, 1, 1], [0.3, -1.0, 0.5, 2.0, -0.2], (0.4, -0.3, -0.9, 1.1)
    total, ones = 0.0, np.zeros(5)
    for labels in np.ndindex(2, 2, 2, 2, 2):
        weight = np.exp(np.dot(labels, odds) + sum(pair[2 * labels[parent[i]] + labels[i]] for i in range(1, 5)))
        total, ones = total + weight, ones + weight * np.array(labels)
    assert np.allclose(extraction.marginals(parent, odds, pair)[0], ones / total)


def test_pages_give_their_articles(spark):
    model = extraction.train(labelled_pages())
    wrong = nodes = 0
    for page in map(extraction.Page, labelled_pages(80, seed=77)):
        likely, _ = extraction.marginals(page.parent, [float(model[0][f].sum()) for f in page.features()], model[1])
        own = [(p > 0.5) != t for p, t, w in zip(likely, page.truth, page.words) if w]
        wrong, nodes = wrong + sum(own), nodes + len(own)
    assert wrong < 0.05 * nodes
    html = "<body><nav><a>Home</a> <a>News</a></nav><article><h1>A&amp;B</h1><p>One <b>t</b>wo<br>three<p>Four&nbsp; five<script>x</script></article><section class=comments><p>Nice text, thanks</p></section><footer>&copy; me</fo"
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", "")], "page_id bigint, url string, html string")
    assert [r.text for r in extraction.extract(pages, model).orderBy("page_id").collect()] == ["A&B One two three Four five", "", ""]


def test_a_head_may_stay_open():
    for rest in ("<body><p>One two</p></body>", "<p>One two</p>", "<span>One</span> two", "One <b>two</b>"):
        page = extraction.Page(f"<html><head><meta charset=utf-8><title>Name</title><style>p {{}}</style>\n{rest}</html>")
        assert "".join(x for _, parts in page.texts for x in parts).split() == ["One", "two"]


def test_neighbours_against_all_products(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32) * rng.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(4000, None), (4020, [0.0] * 16), (4040, [float("nan")] * 16), (4060, [None] * 16)]
    usable = neighbours.usable(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    assert usable.count() == 3000
    found = neighbours.nearest(neighbours.build_index(usable, shard_rows=1600), usable.filter("vec_id % 20 = 0"), 10).collect()
    scores, hits = vectors.astype(float) @ vectors.astype(float).T, 0
    np.fill_diagonal(scores, -np.inf)
    for r in found:
        assert np.isclose(r.score, scores[r.query_id, r.vec_id])
        hits += r.vec_id in np.argsort(-scores[r.query_id])[:10]
    assert len(found) == 1500 and hits >= 0.9 * 1500


def test_roles_of_a_table_come_back_as_they_were(spark):
    """Made-up turns whose roles another layout would rename."""
    turns = [("human", "hi"), ("bot", "<b>"), ("assistant", "ok"), ("gpt", "")]
    table = spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)], "conv_id bigint, turn int, role string, text string")
    found = formatting.chat_digests(table).first()
    whole = "".join(f"{role}\n{text}\n" for role, text in turns)
    assert (found.n_turns, found.turns_sha256) == (4, hashlib.sha256(whole.encode()).hexdigest())
    assert (found.loss_chars, found.loss_sha256) == (2, hashlib.sha256(b"ok").hexdigest())
