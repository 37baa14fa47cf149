"""Approximate nearest neighbours by inner product, with a navigable small-world graph for each shard.

Vectors are spread over shards of bounded size. A shard's hierarchical graph
is stored as flat neighbour arrays; each level links its members to near but
diverse ones, and a search descends from the sparsest level to the full one.
Queries go to all shards in blocks, and the shards' results are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import staged
from strata.sources.tables import read_table

#: Vectors in a shard and queries in a block, about.
SHARD = 25_000
BLOCK = 5_000
#: Links of a node, width of the search while building and while searching.
LINKS = 32
BUILD_WIDTH = 64
SEARCH_WIDTH = 256
_STEP = 256
_INDEX = "shard int, ids array<bigint>, sizes array<int>, vectors binary, links binary"


def _search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The `width` best nodes found for each query, best first, with their similarities; -1 where there are fewer.

    All queries walk the graph together: each step opens the best nodes not yet opened.
    """
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = True  # where missing links point to
    seen[rows, entry] = True
    best = np.full((len(queries), width), -1)
    near = np.full((len(queries), width), -np.inf, np.float32)
    k = min(entry.shape[1], width)
    best[:, :k] = entry[:, :k]
    near[:, :k] = np.where(entry[:, :k] >= 0, np.einsum("qd,qkd->qk", queries, vectors[entry[:, :k]]), -np.inf)
    done = near == -np.inf
    while not done.all():
        first = np.argsort(np.where(done, np.inf, -near), axis=1, kind="stable")[:, :4]
        live = ~done[rows, first]
        done[rows, first] = True
        new = np.where(live[:, :, None], links[best[rows, first]], -1).reshape(len(queries), -1)
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[rows, new]] = -1
        seen[rows, new] = True
        score = np.full(new.shape, -np.inf, np.float32)
        q, c = np.nonzero(new >= 0)
        score[q, c] = np.einsum("nd,nd->n", queries[q], vectors[new[q, c]])
        near, best = np.concatenate([near, score], 1), np.concatenate([best, new], 1)
        done = np.concatenate([done, new < 0], 1)
        keep = np.argpartition(-near, width - 1, axis=1)[:, :width]
        near, best, done = near[rows, keep], best[rows, keep], done[rows, keep] | (near[rows, keep] == -np.inf)
    order = np.argsort(-near, axis=1, kind="stable")
    return best[rows, order], near[rows, order]


def _diverse(vectors: np.ndarray, found: np.ndarray, near: np.ndarray, links: int) -> np.ndarray:
    """Of each row's candidates, best first, up to `links` that are nearer to the row's node than to one chosen before; then the best others."""
    own = vectors[found]
    between = own @ own.transpose(0, 2, 1)
    chosen = np.zeros(found.shape, bool)
    for i in range(found.shape[1]):
        blocked = (chosen & (between[:, i] > near[:, i, None])).any(1)
        chosen[:, i] = ~blocked & (found[:, i] >= 0) & (chosen.sum(1) < links)
    order = np.argsort(np.where(found < 0, 2, ~chosen), axis=1, kind="stable")[:, :links]
    return np.take_along_axis(found, order, 1)


def _link(vectors: np.ndarray, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
    """Link new nodes with their chosen ones, both ways; a node with too many links keeps diverse ones."""
    links[new, : chosen.shape[1]] = chosen
    a, b = np.repeat(new, chosen.shape[1]), chosen.ravel()
    a, b = a[b >= 0], b[b >= 0]
    order = np.argsort(b, kind="stable")
    a, b = a[order], b[order]
    nodes, first, n = np.unique(b, return_index=True, return_counts=True)
    for low in range(0, len(nodes), _STEP):
        some = slice(low, low + _STEP)
        wide = np.full((len(nodes[some]), n[some].max()), -1)
        place = np.arange(n[some].sum()) - np.repeat(np.cumsum(n[some]) - n[some], n[some])
        wide[np.repeat(np.arange(len(wide)), n[some]), place] = a[first[low]: first[low] + n[some].sum()]
        wide = np.sort(np.concatenate([links[nodes[some]], wide], 1), axis=1)
        wide[:, 1:][wide[:, 1:] == wide[:, :-1]] = -1
        near = np.where(wide >= 0, np.einsum("nd,nkd->nk", vectors[nodes[some]], vectors[wide]), -np.inf)
        order = np.argsort(-near, axis=1, kind="stable")[:, : 3 * links.shape[1]]
        links[nodes[some]] = _diverse(vectors, np.take_along_axis(wide, order, 1), np.take_along_axis(near, order, 1), links.shape[1])


def level_sizes(n: int) -> list[int]:
    """Members of each level, the full one first; a level holds the first nodes of the one below."""
    sizes = [n]
    while sizes[-1] > 4 * LINKS:
        sizes.append(sizes[-1] // 16)
    return sizes


def build(vectors: np.ndarray) -> list[np.ndarray]:
    """Each level's neighbour array (members x LINKS, -1: none) over vectors of equal length, the full level first."""
    levels: list[np.ndarray] = []
    for size in reversed(level_sizes(len(vectors))):
        links, done = np.full((size, LINKS), -1), 0
        while done < size:
            # So many at once as are linked already: those compare with each other, too.
            new = np.arange(done, min(size, done + max(_STEP, min(done, 4 * _STEP))))
            own = vectors[new] @ vectors[new].T
            np.fill_diagonal(own, -np.inf)
            k = min(BUILD_WIDTH // 2, len(new))
            found = np.argpartition(-own, k - 1, axis=1)[:, :k]
            near = np.take_along_axis(own, found, 1)
            found = np.where(near > -np.inf, new[found], -1)
            if done:
                above = levels[::-1] if levels and done >= len(levels[-1]) else []
                walked = [find([links[:done], *above], vectors[:done], vectors[some], BUILD_WIDTH)
                          for some in np.array_split(new, -(-len(new) // _STEP))]
                found = np.concatenate([found, np.concatenate([w[0] for w in walked])], 1)
                near = np.concatenate([near, np.concatenate([w[1] for w in walked])], 1)
            order = np.argsort(-near, axis=1, kind="stable")[:, :BUILD_WIDTH]
            found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
            chosen = np.concatenate([_diverse(vectors, found[i: i + _STEP], near[i: i + _STEP], LINKS // 2) for i in range(0, len(new), _STEP)])
            _link(vectors, links, new, chosen)
            done += len(new)
        levels.append(links)
    return levels[::-1]


def find(levels: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Descend from the sparsest level; see _search."""
    entry = np.repeat(np.arange(min(4, len(levels[-1])))[None], len(queries), 0)
    for links in levels[:0:-1]:
        entry = _search(vectors[: len(links)], links, queries, entry, 8)[0]
    return _search(vectors[: len(levels[0])], levels[0], queries, entry, width)


def index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One shard's stored index: ids, level sizes, float32 vectors and the levels' neighbour arrays."""
    rows = rows.sort_values("vec_id", kind="stable")
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float32)
    # With one more component all have the same length, and the inner product with a query stays.
    squares = (vectors.astype(np.float64) ** 2).sum(1)
    even = np.concatenate([vectors, np.sqrt(squares.max() - squares)[:, None].astype(np.float32)], 1)
    levels = build(even / np.float32(np.sqrt(squares.max())))
    return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "ids": [rows["vec_id"].to_numpy()], "sizes": [[len(x) for x in levels]],
                         "vectors": [np.ascontiguousarray(vectors).tobytes()], "links": [np.concatenate(levels).astype(np.int32).tobytes()]})


def search_shard(queries: pd.DataFrame, index: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k best of one shard but the query itself, scored in double precision."""
    empty = pd.DataFrame({"query_id": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64), "score": np.empty(0)})
    if queries.empty or index.empty:
        return empty
    row = index.iloc[0]
    ids = np.asarray(row["ids"])
    vectors = np.frombuffer(row["vectors"], np.float32).reshape(len(ids), -1)
    levels = np.split(np.frombuffer(row["links"], np.int32).reshape(-1, LINKS).astype(np.int64), np.cumsum(row["sizes"])[:-1])
    out = [empty]
    for low in range(0, len(queries), _STEP):
        some = queries.iloc[low: low + _STEP]
        wanted = np.stack(some["vector"].to_numpy()).astype(np.float64)
        found, _ = find(levels, vectors, (wanted / np.abs(wanted).max(1, keepdims=True)).astype(np.float32), max(SEARCH_WIDTH, 2 * k))
        q, c = np.nonzero(found >= 0)
        hits = pd.DataFrame({"query_id": some["vec_id"].to_numpy()[q], "vec_id": ids[found[q, c]],
                             "score": np.einsum("nd,nd->n", wanted[q], vectors[found[q, c]].astype(np.float64))})
        hits = hits[hits["query_id"] != hits["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        out.append(hits.groupby("query_id").head(k))
    return pd.concat(out)


def usable(embeddings: DataFrame) -> DataFrame:
    """Rows (vec_id, vector) that can take part: not null, not all zero, every component finite."""
    fit = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col("embedding")
    return embeddings.filter(vector.isNotNull() & F.forall(vector, fit) & F.exists(vector, lambda x: x != 0)).select("vec_id", vector.alias("vector"))


def build_index(vectors: DataFrame, shard_rows: int = SHARD) -> DataFrame:
    """The stored index of rows (vec_id, vector), a row a shard. Vectors of another length than the others fail."""
    shards = max(1, -(-vectors.count() // shard_rows))
    placed = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    return staged(placed.groupBy("shard").applyInPandas(index_shard, _INDEX), "neighbour-index")


def nearest(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Each query's k nearest: (query_id, rank, vec_id, score), ties to the smaller vec_id."""
    blocks = max(1, -(-queries.count() // BLOCK))
    shards = [r[0] for r in index.select("shard").distinct().collect()]  # one number a shard
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.array(*map(F.lit, shards)).cast("array<int>")))
    held = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block")).applyInPandas(
        lambda q, i: search_shard(q, i, k), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k nearest of every vector whose id is divisible by 20, among all others."""
    vectors = usable(read_table(spark, root, "embeddings"))
    return nearest(build_index(vectors), vectors.filter("vec_id % 20 = 0"), k)
