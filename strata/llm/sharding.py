"""Put documents into shards of nearly equal bytes by a k-d tree over their metadata.

A node of the tree splits at a weighted median along the metadata dimension
in which its rows are widest, until each leaf holds the bytes of one shard.
Medians come from histograms of fixed size that the cluster sums up, so the
tree costs the same few small jobs at any number of rows. Equal texts stay in
one shard, unless they don't fit in one: texts that fill much of a shard are
placed first, and the tree deals the others to the room that is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import numbered, staged
from strata.sources.tables import read_table

SHARDS = 24
#: A position along a dimension: so many bits of the value, then as many of a hash that parts equal values.
_BITS = 20
_BINS = 4096
_HEAVY = 8


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place each document: (doc_id, size, text_hash, shard, slot).

    size is the UTF-8 bytes of the text (null: none) plus 8 for its id; slots
    number each shard's documents from 0. Dimensions are size, source and
    language; a null counts as the lowest value. With fewer distinct texts
    than shards, some shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), text_hash().alias("text_hash"),
        F.log2(F.octet_length(text) + 8.0).alias("d0"), _code("source").alias("d1"), _code("lang").alias("d2"))
    rows = staged(rows, "shard-rows")
    dims = ["d0", "d1", "d2"]
    sums = rows.agg(F.sum("size"), *[f(d) for d in dims for f in (F.min, F.max)]).first()
    total, ends = sums[0] or 0, [x or 0.0 for x in sums[1:]]
    texts = rows.groupBy("text_hash").agg(F.sum("size").alias("bytes"))
    # At most shards x _HEAVY texts can weigh so much.
    heavy = texts.filter(F.col("bytes") > total / shards / _HEAVY).collect()
    large = {r["text_hash"]: r["bytes"] for r in heavy if r["bytes"] <= total / shards}
    room, first = _placed_first(large, [total / shards] * shards)
    piece = F.when(F.col("text_hash").isin([r["text_hash"] for r in heavy if r["text_hash"] not in large]),
                   F.pmod(F.xxhash64("doc_id"), F.lit(1024))).otherwise(F.lit(0))
    rows = rows.withColumn("piece", piece)
    units = rows.filter(~F.col("text_hash").isin(list(large))).groupBy("text_hash", "piece").agg(F.sum("size").alias("bytes"), F.min(F.struct(*dims)).alias("at"))
    units = staged(units.select("text_hash", "piece", "bytes", *[
        _key(F.col("at")[d], ends[2 * i], ends[2 * i + 1]).alias(f"k{i}") for i, d in enumerate(dims)]), "shard-units")
    placed = units.select(F.col("text_hash").alias("_hash"), F.col("piece").alias("_piece"),
                          _tree(units, len(dims), room).alias("shard"))
    placed = placed.unionByName(documents.sparkSession.createDataFrame(first, "_hash bigint, _piece bigint, shard int"))
    joined = rows.join(placed, (F.col("text_hash") == F.col("_hash")) & (F.col("piece") == F.col("_piece")))
    joined = joined.select("doc_id", "size", "text_hash", "shard")
    return numbered(joined, ["shard"], [], "doc_id", "slot").select(
        "doc_id", "size", "text_hash", "shard", F.col("slot").cast("long").alias("slot"))


def _placed_first(bytes_of: dict[int, int], room: list[float]) -> tuple[list[float], list[tuple[int, int, int]]]:
    """Put texts, the largest first, where most room is: the room left in each shard, and rows (text_hash, 0, shard)."""
    room, rows = list(room), []
    for text, size in sorted(bytes_of.items(), key=lambda x: (-x[1], x[0])):
        shard = room.index(max(room))
        room[shard] -= size
        rows.append((text, 0, shard))
    return [max(r, 0.0) for r in room], rows


def text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _code(name: str) -> Column:
    """A number that orders strings as their first six bytes do."""
    return F.conv(F.rpad(F.hex(F.substring(F.coalesce(name, F.lit("")).cast("binary"), 1, 6)), 12, "0"), 16, 10).cast("double")


def _key(value: Column, low: float, high: float) -> Column:
    """A unit's position along a dimension, as an integer that hardly any other unit has."""
    part = F.floor((value - low) / ((high - low) or 1.0) * ((1 << _BITS) - 1))
    return (part * (1 << _BITS) + F.pmod(F.xxhash64("text_hash", "piece"), F.lit(1 << _BITS))).cast("long")


def _tree(units: DataFrame, dims: int, room: list[float]) -> Column:
    """The shard of a unit, as an expression over its positions; shards get bytes in proportion to their room."""
    splits: dict[int, tuple[int, int]] = {}  # by node: dimension and first key of the right half
    leaves = {1: (0, len(room))}  # by node, its first shard and the end; the children of node n are 2n and 2n + 1
    while open_nodes := {n: ends for n, ends in leaves.items() if ends[1] - ends[0] > 1 and n not in splits}:
        halves = {n: (low, (low + high) // 2, high) for n, (low, high) in open_nodes.items()}
        share = {n: sum(room[low:mid]) / (sum(room[low:high]) or 1.0) for n, (low, mid, high) in halves.items()}
        splits |= _medians(units, _reached(splits, {}), share, dims)
        for n, (low, mid, high) in halves.items():
            leaves |= {2 * n: (low, mid), 2 * n + 1: (mid, high)}
    return _reached(splits, {n: low for n, (low, _) in leaves.items() if n not in splits})


def _reached(splits: dict[int, tuple[int, int]], names: dict[int, int], node: int = 1) -> Column:
    """The node that a unit has reached, or the node's name."""
    if node not in splits:
        return F.lit(names.get(node, node))
    dim, at = splits[node]
    return F.when(F.col(f"k{dim}") < at, _reached(splits, names, 2 * node)).otherwise(_reached(splits, names, 2 * node + 1))


def _medians(units: DataFrame, node: Column, share: dict[int, float], dims: int) -> dict[int, tuple[int, int]]:
    """For each open node the widest dimension and the key below which it has its left half's share of bytes."""
    units = units.withColumn("node", node).filter(F.col("node").isin(list(share)))
    ends = units.groupBy("node").agg(F.sum("bytes"), *[F.max(f"k{i}") - F.min(f"k{i}") for i in range(dims)]).collect()
    wide = {r[0]: max(range(dims), key=lambda i: (r[2 + i] >> _BITS, -i)) for r in ends}
    left = {r[0]: r[1] * share[r[0]] for r in ends}
    low, width, before = dict.fromkeys(wide, 0), 1 << 2 * _BITS, dict.fromkeys(wide, 0)
    while width > 1 and wide:
        step = max(1, width // _BINS)
        key = reduce(lambda out, n: F.when(F.col("node") == n, F.col(f"k{wide[n]}") - low[n]).otherwise(out), wide, F.lit(-1))
        bins = units.withColumn("at", key).filter((F.col("at") >= 0) & (F.col("at") < width))
        sums: dict[int, list] = {n: [] for n in wide}
        for n, b, w in bins.groupBy("node", F.floor(F.col("at") / step)).agg(F.sum("bytes")).collect():
            sums[n].append((b, w))
        for n, found in sums.items():
            at = 0
            for at, w in sorted(found):
                if before[n] + w > left[n]:
                    break
                before[n] += w
            low[n] += at * step
        width = step
    # The last key may go to either side: to the nearer one.
    last = units.withColumn("at", reduce(lambda out, n: F.when(F.col("node") == n, F.col(f"k{wide[n]}") == low[n]).otherwise(out), wide, F.lit(False)))
    weight = dict(last.filter("at").groupBy("node").agg(F.sum("bytes")).collect()) if wide else {}
    over = {n: before[n] + weight.get(n, 0) - left[n] < left[n] - before[n] for n in wide}
    return {n: (wide.get(n, 0), low.get(n, 0) + over.get(n, 0)) for n in share}


def with_shards(rows: DataFrame, placed: DataFrame) -> DataFrame:
    """Rows that have doc_id and text_hash, with shard and slot. Rows equal in both, as a mix repeats them, take one place each."""
    key = F.xxhash64("doc_id", "text_hash")
    places = placed.groupBy(key.alias("_place")).agg(F.collect_list(F.struct("shard", "slot")).alias("_places"))
    joined = rows.withColumn("_key", key).join(places, F.col("_key") == F.col("_place"))
    copy = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    joined = joined.withColumn("_at", F.get("_places", copy - 1))
    return joined.select(*rows.columns, F.col("_at.shard").alias("shard"), F.col("_at.slot").alias("slot"))


def sharded_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents with their columns, shard and slot; columns of these names are replaced."""
    kept = documents.select(*[c for c in documents.columns if c not in ("shard", "slot", "text_hash")])
    return with_shards(kept.withColumn("text_hash", text_hash()), shard_documents(documents, shards)).drop("text_hash")


def document_shards(spark: SparkSession, root: str, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document, with its size and its text's checksum."""
    documents = read_table(spark, root, "documents")
    text = F.coalesce("text", F.lit(""))
    sums = documents.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), text_hash().alias("text_hash"), F.crc32(text).alias("text_crc32"))
    return with_shards(sums, shard_documents(documents, shards)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
