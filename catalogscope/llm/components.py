"""Connected components and similarity clusters, as joins, aggregations and comparisons of bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from catalogscope.llm.words import slices
from catalogscope.session import checkpoint_root

#: Turns a column of texts into the sorted, distinct shingle hashes of each.
Sets = Callable[[pa.ChunkedArray], list[np.ndarray]]

#: Sum of the sizes of the items that one task compares with others.
BLOCK = 1 << 18
#: Cells of a matrix in which a task counts shared hashes.
CELLS = 1 << 22
#: Hash values that ``narrowed`` broadcasts at most.
TAGS = 1 << 20
#: Tasks of a round of ``connected_components`` at least, and links for which there is one more.
TASKS, LINKS = 8, 100_000
#: Columns of a sketch: two bits of each of 64 MinHash values, the first bits in one number and the second ones in the other.
SKETCH = ["bits0", "bits1"]
#: Values of two sketches that may differ. At a similarity of 0.8, more than these do with probability 0.000002.
DIFFERENT = 24


def narrowed(rows: DataFrame, wanted: DataFrame, *columns: str) -> DataFrame:
    """The rows whose ``columns`` are among the wanted ones, thinned out before the join.

    Only hash values modulo ``TAGS`` are broadcast, so the broadcast has a fixed bound.
    They keep most unwanted rows, with their texts, out of the shuffle of the exact join. A further
    join on the same columns doesn't shuffle them again.
    """
    tag = F.xxhash64(*columns).bitwiseAND(TAGS - 1)
    tags = F.broadcast(wanted.select(tag.alias("tag")).distinct())
    return rows.join(tags, tag == F.col("tag"), "left_semi").join(wanted.select(*columns).distinct(), list(columns), "left_semi")


def connected_components(links: DataFrame) -> DataFrame:
    """Distributed union-find: per node of the links ``(a, b)``, its component's smallest node.

    Every round joins each node's larger neighbours, then its smaller ones, to the
    smallest neighbour, which at least halves long chains. No node's neighbours are
    gathered in one place, so a node may have any number of them. Each round ends
    in a checkpoint and can start again from the last. The tasks of a round grow in number with
    the links: each task leaves files in every shuffle, which for few links would take far more room than
    the links do. Returns ``node, component``.
    """
    checkpoint_root(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct().checkpoint()
    before = None
    while (now := stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()) != before:
        before, tasks = now, TASKS + now[0] // LINKS
        stars = stars.coalesce(tasks)
        both = stars.unionAll(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.min(F.least("node", "low")).alias("root"))
        stars = both.where("low > node").join(lowest, "node").select(F.col("low").alias("node"), F.col("root").alias("low")).coalesce(tasks).distinct()
        lowest = stars.groupBy("node").agg(F.min("low").alias("root"))
        joined = stars.join(lowest, "node")
        stars = joined.where("low <> root").select(F.col("low").alias("node"), F.col("root").alias("low")).unionAll(lowest.select("node", F.col("root").alias("low"))).coalesce(tasks).distinct().coalesce(tasks).checkpoint()
    nodes = stars.select("node", F.col("low").alias("component"))
    return nodes.unionAll(nodes.select(F.col("component").alias("node"), "component").distinct())


def _alike(pairs: DataFrame, threshold: int, sets: Sets) -> DataFrame:
    """The pairs ``a, b`` whose texts ``text_a, text_b`` have a Jaccard similarity of at least ``threshold`` percent."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a", 2 << 20):
                keep = []
                for a, b in zip(sets(part.column("text_a")), sets(part.column("text_b")), strict=True):
                    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
                    keep.append(100 * common >= threshold * (len(a) + len(b) - common))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(compare, "a long, b long")


def _overlaps(some: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many hashes each of some sets shares with each of the others, as products of 0-1 matrices of bounded width."""
    sides = [(np.concatenate(x), np.repeat(np.arange(len(x)), [len(s) for s in x])) for x in (some, others)]
    shared = np.intersect1d(*(flat for flat, _ in sides))
    common = np.zeros((len(some), len(others)), dtype=np.float32)
    width = max(1, CELLS // max(len(some), len(others)))
    for at in range(0, len(shared), width):
        columns = shared[at : at + width]
        factors = []
        for (flat, row), x in zip(sides, (some, others), strict=True):
            place = np.minimum(np.searchsorted(columns, flat), len(columns) - 1)
            hit = columns[place] == flat
            factors.append(np.zeros((len(x), len(columns)), dtype=np.float32))
            factors[-1][row[hit], place[hit]] = 1
        common += factors[0] @ factors[1].T
    return common.astype(np.int64)


def near_sketches(prefix: str, other: str) -> Column:
    """Whether two sketches, whose columns have these prefixes, differ in few enough values."""
    first, second = (F.col(prefix + c).bitwiseXOR(F.col(other + c)) for c in SKETCH)
    return F.bit_count(first.bitwiseOR(second)) <= DIFFERENT


def _asked(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a block that ask, some at a time, and the rows around the same hub that answer; the table is sorted by hub."""
    hub, asks, answers = (table[c].to_numpy() for c in ("hub", "asks", "answers"))
    cuts = np.flatnonzero(np.append(True, hub[1:] != hub[:-1])).tolist()
    for first, last in zip(cuts, [*cuts[1:], len(hub)], strict=True):
        others, asking = first + np.flatnonzero(answers[first:last]), first + np.flatnonzero(asks[first:last])
        step = min(256, max(1, CELLS // max(1, len(others))))
        yield from ((asking[i : i + step], others) for i in range(0, len(asking) if len(others) else 0, step))


def _by_block(blocks: DataFrame) -> GroupedData:
    """Blocks hold little data for their work: with a stated number of partitions, adaptive execution doesn't merge them."""
    key = ["block", "ask_part", "other_part"]
    return blocks.repartition(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key).groupBy(*key)


def _promising(blocks: DataFrame) -> DataFrame:
    """``hub, item`` of the items whose sketch is near that of an item of another class around the same hub."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("hub")
        kind = table["class"].to_numpy()
        bits = [table[c].to_numpy() for c in SKETCH]
        hit = np.zeros(len(table), dtype=bool)
        for part, others in _asked(table):
            differ = np.bitwise_count(((bits[0][part, None] ^ bits[0][others]) | (bits[1][part, None] ^ bits[1][others])).view(np.uint64))
            near = (differ <= DIFFERENT) & (kind[others] != kind[part, None])
            hit[part] |= near.any(axis=1)
            hit[others] |= near.any(axis=0)
        return table.select(["hub", "item"]).filter(pa.array(hit))

    return _by_block(blocks).applyInArrow(compare, "hub long, item long").distinct()


def _across(blocks: DataFrame, threshold: int, sets: Sets) -> DataFrame:
    """Links ``a, b`` between the asking and the answering items around each hub of a block, one for each item and class that it is similar to."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("hub")
        item, kind = table["item"].to_numpy(), table["class"].to_numpy()
        found = sets(table["text"])
        count = np.array([len(s) for s in found], dtype=np.int64)
        links = []
        for part, others in _asked(table):
            near = 100 * np.minimum(count[others], count[part, None]) >= threshold * np.maximum(count[others], count[part, None])
            near &= kind[others] != kind[part, None]
            if not near.any():
                continue
            common = _overlaps([found[i] for i in part], [found[j] for j in others])
            near &= 100 * common >= threshold * (count[part, None] + count[others] - common)
            for i in np.flatnonzero(near.any(axis=1)).tolist():
                hits = others[near[i]]
                links += [(item[part[i]], item[j]) for j in hits[np.unique(kind[hits], return_index=True)[1]]]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return _by_block(blocks).applyInArrow(compare, "a long, b long")


def _blocks(members: DataFrame) -> DataFrame:
    """The rows around each hub in blocks of bounded size, such that each one that asks meets all others in some block."""
    parts = members.groupBy("hub").agg(F.ceil(F.sum(F.when(F.col("asks"), F.col("size"))) / BLOCK).alias("ask_parts"), F.ceil(F.sum("size") / BLOCK).alias("other_parts"))
    sizes = members.agg(F.sum("size")).first()[0] or 0
    columns = members.drop("asks").columns
    members = members.join(parts, "hub")
    # hubs with few items around them share blocks, in which each item has one row
    shared = max(int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")), sizes // BLOCK)
    few = members.where("other_parts = 1").selectExpr(f"pmod(xxhash64(hub), {shared}L) as block", *columns, "asks", "true as answers", "0L as ask_part", "0L as other_part")
    many = members.where("other_parts > 1")
    own, every = "pmod(xxhash64(item), {0}s) as {0}", "explode(sequence(0L, {0}s - 1)) as {0}"
    asking = many.where("asks").selectExpr("hub as block", *columns, "true as asks", "false as answers", own.format("ask_part"), every.format("other_part"))
    others = many.selectExpr("hub as block", *columns, "false as asks", "true as answers", every.format("ask_part"), own.format("other_part")).select(*asking.columns)
    return few.unionAll(asking).unionAll(others)


def clusters(postings: DataFrame, threshold: int, texts: Callable[[DataFrame], DataFrame], sets: Sets, likely: Callable[[DataFrame], DataFrame] = lambda pairs: pairs) -> DataFrame:
    """Components of all similar items among those that share a key.

    ``postings`` has ``key, item, size``, where ``size`` is the number of an item's shingles: it can only be
    similar to one of at least ``threshold`` percent of it. The rest is as for ``clusters_around``.
    """
    hub = F.min(F.struct(F.xxhash64("item"), F.col("item").alias("hub"), F.col("size").alias("hub_size"))).alias("hub")
    # most keys are rare, so counting before the shuffle would only send them twice
    postings = postings.repartition("key")
    lists = postings.groupBy("key").agg(hub, F.min("item").alias("low"), F.max("item").alias("high"), (F.count("*") > 2).alias("more")).where("low < high").select("key", "hub.hub", "hub.hub_size", "more")
    around = postings.join(lists, "key").groupBy("hub", "hub_size", "item", "size").agg(F.max("more").alias("more")).checkpoint()
    return clusters_around(around, threshold, texts, sets, likely)


def clusters_around(around: DataFrame, threshold: int, texts: Callable[[DataFrame], DataFrame], sets: Sets, likely: Callable[[DataFrame], DataFrame] = lambda pairs: pairs) -> DataFrame:
    """Components of all similar items among those that share a hub.

    ``around`` is stored and has ``hub, item, size, more`` for each item that shares a key with the hub, and for the hub:
    ``size`` says how much work an item is, and ``more`` whether others have the key too. With ``hub_size``, sizes are
    numbers of shingles, and items of too different a size aren't compared. ``texts`` finds ``item, text``
    of wanted items; with the columns ``SKETCH`` and ``near``, only of those whose sketches are near each other, where
    ``near`` says so of item and hub. ``sets`` finds their shingles, whose Jaccard similarity counts. ``likely`` may thin out pairs ``a, b`` before that.

    A large group of similar items must not become all its pairs. First every item
    is compared with the hub of each of its keys, which is the same item for most keys of a group. What this
    links is one class from then on. After it, only items outside their hub's class are
    compared with the others around that hub, in blocks of bounded size that return no more than
    one link for each class. A pair that is left out is connected already, so no component is missed.
    Returns ``node, component`` for the items with a link.
    """
    pairs = around.where("item <> hub")
    if "hub_size" in around.columns:
        pairs = pairs.where(f"100 * least(size, hub_size) >= {threshold} * greatest(size, hub_size)")
    sketch = [c for c in SKETCH if c in around.columns]
    if sketch:
        pairs = pairs.where("near")
    pairs = likely(pairs.select(F.least("item", "hub").alias("a"), F.greatest("item", "hub").alias("b")).distinct()).checkpoint()
    found = texts(pairs.select(F.explode(F.array("a", "b")).alias("item")).distinct())
    links = _alike(pairs.join(found.toDF("a", "text_a"), "a").join(found.toDF("b", "text_b"), "b"), threshold, sets).checkpoint()
    components = connected_components(links).checkpoint()

    # where a key has only its hub and one item, no others are left to compare
    classed = around.where("more").join(components.withColumnRenamed("node", "item"), "item", "left").select("hub", "item", "size", F.coalesce("component", "item").alias("class"), *sketch)
    other = F.when(F.col("item") != F.col("hub"), F.col("class"))
    mixed = classed.groupBy("hub").agg(F.min(other).alias("low"), F.max(other).alias("high"), F.max(F.when(F.col("item") == F.col("hub"), F.col("class"))).alias("main")).where("low < high")
    members = classed.where("item <> hub").join(mixed.select("hub", "main"), "hub").withColumn("asks", F.expr("class <> main")).drop("main").checkpoint()
    if sketch:
        # a sketch is as much work as 64 shingles
        promising = _promising(_blocks(members.withColumn("size", F.lit(64).cast("long"))))
        members = members.drop(*sketch).join(promising, ["hub", "item"], "left_semi").checkpoint()
    blocks = _blocks(members).join(texts(members.select("item").distinct()), "item")
    more = _across(blocks, threshold, sets).checkpoint()
    return connected_components(links.unionAll(more)) if not more.isEmpty() else components
