"""N-gram Jaccard join: exact links between texts whose shingle sets overlap enough.

Two texts link if 100 * |intersection| >= ``threshold`` * |union| of their sets
of distinct word shingles.  The join finds the groups of texts that links
connect, without listing all pairs of a group.

1. Texts with equal sets are one *node*, so copies cost nothing further.
2. Linked sets differ in few shingles.  Of its shingles with the smallest
   hashes, a set with a partner therefore shares a known number with it.  Sets
   in which fewer of these occur elsewhere are done.
3. The others meet by size.  Small sets list all pairs of their rarest shared
   shingles, so only sets that agree in two of them meet.  Large sets would
   have too many pairs; they scan the inverted lists of single shingles.  The
   boundary is the size at which the rows of both together are fewest.
4. Where sets meet, all are compared with one of them, the hub.  Those found
   connected need no more comparing.  Once this connects few more, all remaining
   pairs that are not connected yet are compared, each in the first list that
   both are in.  Short sketches rule out most of these: they never understate
   how alike two sets are.  Every other comparison is exact.

Words are maximal runs of characters other than ASCII white space, after
lower-casing A-Z.  A text with fewer words than a shingle has its whole
sequence as its only shingle.  Null and wordless texts have none and link with
nothing.  Shingles are told apart by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcover.functions.frames import materialize
from trailcover.llm.components import connected_components
from trailcover.llm.key_filter import broadcast_filter
from trailcover.llm.words import NOT_SPACE, mix, read_words, shingle_sets, text_slices

# What it costs to list one pair of shingles, in scanned list entries.
PAIR_COST = 16
# A set is compared with a few hubs of a long list first, so scanning one costs at most this.
LIST_COST = 64
# Comparing with hubs goes on while a round leaves at most this share of the pairs.
WORTHWHILE = 0.8
HUBS = 2
# So many of a set's rarest shingles are looked at to see whether two sets have met before.
MET_KEYS = 32
# A sketch has one bit for each of so many remainders of the shingle hashes: whether their number is odd.
SKETCH_BITS = 1024
SKETCH = [f"s{i}" for i in range(SKETCH_BITS // 64)]


def most_missing(n, threshold: int):
    """How many of its ``n`` shingles a set may not share with a partner."""
    return (100 - threshold) * n // 100


def sure_shared(n, threshold: int):
    """How many of a set's first shingles by hash a partner of its size shares at least."""
    return np.minimum(n - most_missing(n, threshold), 2 + n // 16)


def least_shared(n, threshold: int):
    """The same for a partner of any size."""
    return sure_shared(-(-threshold * n // 100), threshold)


def text_sets(documents: DataFrame, make, schema: str, size: int) -> DataFrame:
    """Rows that ``make`` gives for the ids, nodes and sets of a batch, and the places of nodes new to the task."""

    def rows(batches):
        seen: set[int] = set()
        for batch in text_slices(batches):
            sets = shingle_sets(read_words(batch.column("text"), NOT_SPACE), size)
            nodes = np.array([mix(s + np.uint64(1)).sum(dtype=np.uint64) for s in sets], np.uint64)
            nodes = mix(nodes + np.array([len(s) for s in sets], np.uint64)).view(np.int64)
            new = [i for i, (node, s) in enumerate(zip(nodes.tolist(), sets)) if len(s) and node not in seen and not seen.add(node)]
            out = make(batch.column("doc_id"), nodes, sets, np.array(new, np.intp))
            yield pa.RecordBatch.from_arrays(list(out.values()), list(out))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, schema)


def measured_texts(documents: DataFrame, size: int, threshold: int) -> DataFrame:
    """(doc_id, n_shingles, node, first): each text's set; the first shingles by hash only where the node is new to a task."""

    def measure(ids, nodes, sets, new):
        first = [None] * len(sets)
        for i in new:
            n = len(sets[i])
            first[i] = sets[i][: most_missing(n, threshold) + sure_shared(n, threshold)].view(np.int64)
        return {"doc_id": ids, "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "node": pa.array(nodes),
                "first": pa.array(first, pa.list_(pa.int64()))}

    return text_sets(documents, measure, "doc_id long, n_shingles long, node long, first array<long>", size)


def shared_keys(members: DataFrame) -> DataFrame:
    """(key, sets): the first shingles of sets that occur among those of another set, and in how many."""
    rows = members.select("node", F.explode("first").alias("key"))
    return (rows.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most"), F.count("*").alias("sets"))
            .where("least != most").select("key", "sets"))


def candidate_sets(members: DataFrame, keys: DataFrame, threshold: int) -> DataFrame:
    """(node, n, keys): the sets that may have a partner, with their shared shingles, rarest first."""
    likely = broadcast_filter(keys, "key")

    def likely_shared(batches):
        for batch in batches:
            first, n = batch.column("first"), batch.column("n_shingles").to_numpy()
            of = np.repeat(np.arange(len(n)), pc.fill_null(pc.list_value_length(first), 0).to_numpy(zero_copy_only=False))
            key = first.flatten().to_numpy()
            shared = likely.value.may_hold(key.view(np.uint64))
            enough = np.bincount(of[shared], minlength=len(n)) >= least_shared(n, threshold)
            keep = shared & enough[of]
            of = of[keep]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[keep]), pa.array(batch.column("node").to_numpy()[of]), pa.array(n[of].astype(np.int32))], ["key", "node", "n"])

    rows = (members.where("first is not null").select("node", "n_shingles", "first")
            .mapInArrow(likely_shared, "key long, node long, n int").join(keys, "key"))
    sets = rows.groupBy("node").agg(F.first("n").alias("n"), F.sort_array(F.collect_set(F.struct("sets", "key"))).alias("keys"))
    needed = _least_shared_column(F.col("n"), threshold)
    return sets.withColumn("needed", needed).where(F.size("keys") >= F.col("needed"))


def _least_shared_column(n: Column, threshold: int) -> Column:
    """``least_shared`` of a column."""
    partner = F.ceil(n * threshold / 100).cast("int")
    missing = F.floor(partner * (100 - threshold) / 100).cast("int")
    return F.least(partner - missing, 2 + F.floor(partner / 16).cast("int"))


def size_boundary(sets: DataFrame) -> int:
    """The largest set size for which listing pairs of shingles is cheaper than scanning lists."""
    single = F.size("keys") - F.col("needed") + 1
    scanned = F.aggregate(F.slice("keys", F.lit(1), single), F.lit(0).cast("double"), lambda total, k: total + F.least(k["sets"], F.lit(LIST_COST)))
    # Sizes are grouped in steps of an eighth of a doubling.
    step = F.floor(F.log2("n") * 8).cast("int")
    rows = sets.groupBy(step.alias("step")).agg(F.max("n"), F.sum(single.cast("double") * (single + 1) / 2 * PAIR_COST), F.sum(scanned)).collect()
    rows = sorted(rows)
    costs = [sum(r[2] for r in rows[:i]) + sum(r[3] for r in rows[i:]) for i in range(len(rows) + 1)]
    best = costs.index(min(costs))
    return rows[best - 1][1] if best else 0


def meeting_lists(sets: DataFrame, boundary: int, threshold: int) -> DataFrame:
    """(list, node, n, i, j): the lists in which linked sets are sure to meet.

    ``i`` and ``j`` are the places of the list's shingles among those of the set.
    """
    single = F.size("keys") - F.col("needed") + 1
    keys = F.transform(F.slice("keys", F.lit(1), single + 1), lambda k: k["key"])
    at = lambda key, i, j: F.struct(key.alias("list"), i.cast("int").alias("i"), j.cast("int").alias("j"))
    lists = F.transform(F.slice(keys, F.lit(1), single), lambda k, i: at(k, i, i))
    pairs = F.flatten(F.transform(keys, lambda a, i: F.transform(
        F.slice(keys, i + 2, F.size(keys)), lambda b, j: at(F.xxhash64(a, b), i, i + j + 1))))
    none = F.array().cast("array<struct<list:bigint,i:int,j:int>>")
    # Small sets near the boundary may have partners beyond it.
    both = F.concat(F.when(F.col("n") <= boundary, pairs).otherwise(none),
                    F.when(F.col("n") * 100 > boundary * threshold, lists).otherwise(none))
    return sets.repartition("node").select(F.explode(both).alias("at"), "node", "n").select("at.*", "node", "n")


def linked_pairs(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets overlap enough."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))
    # common / (both - common) >= threshold / 100, with the costly intersection named once.
    enough = (100 + threshold) * F.size(F.array_intersect("a_set", "b_set")) >= threshold * (F.size("a_set") + F.size("b_set"))
    # Rows go through one at a time, so the memory needed is that of two sets.
    return pairs.join(side("a"), "a").join(side("b"), "b").where(enough).select("a", "b")


def _pairs_left(lists: DataFrame) -> float:
    """How many pairs that are not connected yet meet in the lists."""
    count = lists.groupBy("list", "name").agg(F.count("*").cast("double").alias("c"))
    left = count.groupBy("list").agg(((F.sum("c") ** 2 - F.sum(F.col("c") ** 2)) / 2).alias("pairs"))
    return left.agg(F.sum("pairs")).first()[0] or 0.0


def hub_pairs(lists: DataFrame, turn: int) -> DataFrame:
    """Every set of a list that is not all connected yet, paired with a few of the list's sets."""
    # A hub is the set with the smallest id after flipping some bits, others for each hub and turn.
    flips = [F.xxhash64(F.lit(turn * HUBS + h)) for h in range(HUBS)]
    hubs = F.array(*(F.min(F.col("node").bitwiseXOR(f)).bitwiseXOR(f) for f in flips))
    hubs = materialize(lists.groupBy("list").agg(F.min("name").alias("x"), F.max("name").alias("y"), hubs.alias("hubs"))
                       .where("x != y").select("list", F.explode(F.array_distinct("hubs")).alias("b")))
    return lists.join(hubs, "list").where("node != b").select(F.col("node").alias("a"), "b").distinct()


def remaining_pairs(lists: DataFrame, sketches: DataFrame, threshold: int) -> DataFrame:
    """The pairs of sets that share a list, are not connected yet and may be alike enough.

    Two sets differ in at least as many shingles as their sketches differ in bits.
    """
    open_lists = lists.groupBy("list").agg(F.min("name").alias("x"), F.max("name").alias("y")).where("x != y").select("list")
    # Shingles that come before those of the list; two sets that share one have met in an earlier list.
    met = F.filter("first", lambda _, k: (k < F.col("j")) & (k != F.col("i")))
    rows = materialize(lists.join(open_lists, "list").join(sketches, "node").select("list", "node", "n", "name", met.alias("met"), *SKETCH))
    other = rows.select("list", *(F.col(c).alias(f"{c}_b") for c in rows.columns if c != "list"))
    differ = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}_b"))) for c in SKETCH), F.lit(0))
    return (rows.join(other, "list").where("name < name_b")
            .where(F.least("n", "n_b") * 100 >= F.greatest("n", "n_b") * threshold)
            .where(differ * (100 + threshold) <= (F.col("n") + F.col("n_b")) * (100 - threshold))
            .where(~F.arrays_overlap("met", "met_b"))
            .select(F.col("node").alias("a"), F.col("node_b").alias("b")).distinct())


def link_sets(lists: DataFrame, sets: DataFrame, sketches: DataFrame, threshold: int) -> DataFrame:
    """Links (a, b) that connect all nodes which any links connect."""
    lists = materialize(lists.withColumn("name", F.col("node")))
    links, left, turn = None, _pairs_left(lists), 0
    while True:
        found = materialize(linked_pairs(hub_pairs(lists, turn), sets, threshold))
        links = found if links is None else links.union(found)
        names = connected_components(links).select("node", F.col("component").alias("name"))
        lists = materialize(lists.drop("name").join(names, "node", "left").withColumn("name", F.coalesce("name", "node")))
        before, left, turn = left, _pairs_left(lists), turn + 1
        if left > WORTHWHILE * before or not left:
            return links.union(materialize(linked_pairs(remaining_pairs(lists, sketches, threshold), sets, threshold)))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Which remainders of the hashes occur an odd number of times, as bits of 64-bit numbers."""
    odd = np.bincount((shingles & np.uint64(SKETCH_BITS - 1)).astype(np.intp), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def near_duplicate_groups(documents: DataFrame, size: int = 4, threshold: int = 85) -> DataFrame:
    """Per document the size of its set and its group: doc_id, n_shingles, component_id.

    A group is named by its smallest doc_id; a document without links is alone.
    """
    members = materialize(measured_texts(documents, size, threshold))
    keys = materialize(shared_keys(members))
    candidates = materialize(candidate_sets(members, keys, threshold))
    wanted = broadcast_filter(candidates, "node")

    def pack(ids, nodes, sets, new):
        keep = new[wanted.value.may_hold(nodes[new].view(np.uint64))]
        bits = np.array([sketch(sets[i]) for i in keep], np.int64).reshape(-1, len(SKETCH))
        return {"node": pa.array(nodes[keep]), "shingles": pa.array([sets[i].view(np.int64) for i in keep], pa.list_(pa.int64()))} | {
            name: pa.array(column) for name, column in zip(SKETCH, bits.T)}

    schema = "node long, shingles array<long>, " + ", ".join(f"{c} long" for c in SKETCH)
    sets = materialize(text_sets(documents, pack, schema, size).dropDuplicates(["node"]))
    first = candidates.select("node", F.transform(F.slice("keys", 1, MET_KEYS), lambda k: k["key"]).alias("first"))
    sketches = sets.select("node", *SKETCH).join(first, "node")
    links = link_sets(meeting_lists(candidates, size_boundary(candidates), threshold), sets, sketches, threshold)
    names = connected_components(links)
    # Equal sets are one node; a group's name is the smallest document of all its nodes.
    nodes = members.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first")).join(names, "node", "left")
    nodes = materialize(nodes.withColumn("component", F.coalesce("component", "node")))
    first = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    nodes = materialize(nodes.join(first, "component").select("node", "component_id"))
    alone = members.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return members.where("n_shingles > 0").join(nodes, "node").select("doc_id", "n_shingles", "component_id").union(alone)
