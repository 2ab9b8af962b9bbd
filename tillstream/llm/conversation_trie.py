"""Totals over the trie of all conversation prefixes, by parallel tree contraction.

Conversations that begin alike share the nodes of their common turns.  Totals of subtrees are found without walking the
trie level by level, which would take a round per turn of the longest conversation:

1. *Rake*: all leaves are taken off at once and add their totals to their parents.
2. *Compress*: nodes with a single child are cut out of their chains, about every second one at a time.  The child moves
   up and carries what the cut node would have added.
3. When only the root is left, the nodes that were cut out are put back and get their totals from their former children.

Each round is a grouping and two joins on node ids; its table is written, so lost executors cost a reading.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tillstream.llm.tables import kept

#: Conversation ids are joined into texts by ranges of this width before they are hashed.
IDS_AT_ONCE = 1000
_NODE = ["conv", "depth"]


def _turn_nodes(turns: DataFrame) -> DataFrame:
    """One row per turn: its depth, a 128-bit key of all turns so far, the key of those before it, and its words.

    A key combines hashes of (position, role, text) by exclusive or, so it grows turn by turn.
    """
    hashed = turns.filter("conv_id is not null").selectExpr("cast(conv_id as long) conv", "turn", "coalesce(role, '') role", "coalesce(text, '') text").selectExpr(
        "conv", "turn", "xxhash64(role, text) a", "xxhash64(1, text, role) b", r"regexp_count(text, '[^\\x20\\x09-\\x0D]+') words")
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "a", "b")
    placed = hashed.withColumn("depth", F.row_number().over(order)).withColumn("last", F.lead("conv").over(order).isNull())
    placed = placed.selectExpr("*", "xxhash64(depth, a, b) x", "xxhash64(b, a, depth) y")
    so_far = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = placed.withColumn("k1", F.expr("bit_xor(x)").over(so_far)).withColumn("k2", F.expr("bit_xor(y)").over(so_far))
    return keyed.selectExpr("conv", "depth", "k1", "k2", "k1 ^ x p1", "k2 ^ y p2", "words", "last")


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 per (depth, k1, k2) of the ascending conversation ids, joined by commas.

    Ids are first joined within ranges; a task then feeds the hash range by range and never holds a whole group.
    """
    ranges = ends.groupBy("depth", "k1", "k2", F.floor(F.col("conv") / IDS_AT_ONCE).alias("part")).agg(F.concat_ws(",", F.sort_array(F.collect_list("conv"))).alias("ids"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, running = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(name).to_pylist() for name in ("depth", "k1", "k2", "ids"))):
                if key == now:
                    running.update(b"," + ids.encode())
                    continue
                if now:
                    done.append((*now, running.hexdigest()))
                now, running = key, hashlib.sha256(ids.encode())
            yield _rows(done)
        yield _rows([(*now, running.hexdigest())] if now else [])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * 4
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.string()))], ["depth", "k1", "k2", "ends_sha256"])

    return ranges.repartition("depth", "k1", "k2").sortWithinPartitions("depth", "k1", "k2", "part").mapInArrow(run, "depth int, k1 long, k2 long, ends_sha256 string")


def _nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every node of the trie, named by its smallest conversation and its depth, with its parent's name."""
    root = conversations.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    root = root.selectExpr("conv", "0 depth", "0L k1", "0L k2", "cast(null as long) p1", "cast(null as long) p2", "n_convs", "0 words")
    nodes = turns.groupBy("depth", "k1", "k2").agg(*[F.min(c).alias(c) for c in ("conv", "p1", "p2", "words")], F.count("*").alias("n_convs"))
    nodes = kept(root.union(nodes.select(root.columns)), "trie-nodes")
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count("*").alias("n_children"))
    parents = nodes.selectExpr("depth + 1 depth", "k1 p1", "k2 p2", "conv parent")
    return nodes.join(children, ["depth", "k1", "k2"], "left").fillna(0, ["n_children"]).join(parents, ["depth", "p1", "p2"], "left")


def subtree_totals(tree: DataFrame, measures: list[str]) -> DataFrame:
    """Sums ``measures`` over the subtree of every node of ``tree`` by contraction.

    ``tree`` has conv and depth (a node's name), parent (the parent's conv; its depth is one less), n_children and the
    measures.  The root has depth 0.
    """
    up, gain, cut = ([f"{kind}_{m}" for m in measures] for kind in ("up", "gain", "cut"))
    state = [*_NODE, "parent", "parent_depth", "live", *measures, *up]
    now = tree.selectExpr(*_NODE, "parent", "depth - 1 parent_depth", "n_children live", *measures, *[f"0L {u}" for u in up],
                          "cast(null as long) cut_conv", "cast(null as int) cut_depth", *[f"0L {c}" for c in cut])
    now = kept(now, "trie-round")
    bits = max((now.agg(F.max("depth")).first()[0] or 0).bit_length(), 1)
    rounds = [now]
    while now.filter("depth > 0").limit(1).count():
        # Rake: leaves hand their totals, and those of nodes cut out above them, to their parents.
        gains = now.filter("live = 0 and depth > 0").groupBy(F.col("parent").alias("conv"), F.col("parent_depth").alias("depth")).agg(
            F.count("*").alias("raked"), *[F.sum(F.col(m) + F.col(u)).alias(g) for m, u, g in zip(measures, up, gain)])
        raked = now.filter("live > 0 or depth = 0").select(state).join(gains, _NODE, "left").selectExpr(
            *_NODE, "parent", "parent_depth", "live - coalesce(raked, 0) live", *[f"{m} + coalesce({g}, 0) {m}" for m, g in zip(measures, gain)], *up)
        # Compress: of two neighbours in a chain, the one whose depth has this round's bit set while the other's hasn't.
        bit = 1 << (len(rounds) - 1) % bits
        chosen = f"live = 1 and depth > 0 and depth & {bit} > 0 and parent_depth & {bit} = 0"
        out = raked.filter(chosen).selectExpr("conv parent", "depth parent_depth", "parent above", "parent_depth above_depth", *[f"{m} out_{m}" for m in measures], *[f"{u} out_{u}" for u in up])
        now = raked.filter(f"not ({chosen})").join(out, ["parent", "parent_depth"], "left").selectExpr(
            *_NODE, "if(above_depth is null, parent, above) parent", "coalesce(above_depth, parent_depth) parent_depth", "live", *measures,
            *[f"{u} + coalesce(out_{m} + out_{u}, 0) {u}" for m, u in zip(measures, up)],
            "if(above_depth is null, null, parent) cut_conv", "if(above_depth is null, null, parent_depth) cut_depth", *[f"{u} + coalesce(out_{m}, 0) {c}" for m, u, c in zip(measures, up, cut)])
        now = kept(now, "trie-round")
        rounds.append(now)
    totals, cuts = now.select(*_NODE, *measures), None
    for table in rounds[:-1]:
        totals = totals.union(table.filter("live = 0 and depth > 0").select(*_NODE, *measures))
    for table in rounds[1:]:
        more = table.filter("cut_depth is not null").selectExpr("cut_conv conv", "cut_depth depth", "conv next", "depth next_depth", *[f"{c} {m}" for m, c in zip(measures, cut)])
        cuts = cuts.union(more) if cuts else more
    if cuts is None:
        return totals
    # Re-expand: a cut node's total is its child's and what was added between.  A child may have been cut later, so
    # links are doubled until each leads to a raked node; there are at most as many links in a row as rounds.
    cuts = kept(cuts, "trie-cuts")
    for _ in range((len(rounds) - 1).bit_length()):
        further = cuts.selectExpr("conv next", "depth next_depth", "next then", "next_depth then_depth", *[f"{m} more_{m}" for m in measures])
        cuts = kept(cuts.join(further, ["next", "next_depth"], "left").selectExpr(
            *_NODE, "coalesce(then, next) next", "coalesce(then_depth, next_depth) next_depth", *[f"{m} + coalesce(more_{m}, 0) {m}" for m in measures]), "trie-cuts")
    ends = totals.selectExpr("conv next", "depth next_depth", *[f"{m} end_{m}" for m in measures])
    return totals.union(cuts.join(ends, ["next", "next_depth"]).selectExpr(*_NODE, *[f"{m} + end_{m} {m}" for m in measures]))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Returns a row per node of the trie of conversation prefixes.

    ``turns`` has conv_id, turn, role and text; ``conversations`` (conv_id) may name further ones without turns.  A node
    stands for one distinct sequence of first turns; the root (depth 0) for none.  Columns: conv_id (the smallest
    conversation that begins with it), depth, parent_conv_id, n_convs, n_children, n_leaves and saved_tokens (over its
    subtree: leaves, and words that needn't be processed again when conversations share their prefixes) and ends_sha256
    (of the ids of the conversations that end there, ascending and joined by commas).

    Turns are ordered by ``turn``, nulls first, and rows with equal ``turn`` in a fixed order of their hashes; repeated
    rows are turns of their own.  A null role or text counts as empty.  Rows without a conv_id take no part.  Without any
    conversation there are no nodes.  Other columns are ignored.
    """
    placed = kept(_turn_nodes(turns), "trie-turns")
    named = placed.filter("depth = 1").select("conv")
    if conversations is not None:
        named = named.union(conversations.filter("conv_id is not null").selectExpr("cast(conv_id as long) conv")).distinct()
    nodes = kept(_nodes(placed, named), "trie")
    tree = nodes.selectExpr(*_NODE, "parent", "n_children", "if(n_children = 0, 1L, 0L) n_leaves", "(n_convs - 1) * words saved_tokens")
    without_turns = named.join(placed.filter("depth = 1").select("conv"), "conv", "left_anti").selectExpr("conv", "0 depth", "0L k1", "0L k2")
    digests = _digests(placed.filter("last").select("conv", "depth", "k1", "k2").union(without_turns))
    found = nodes.join(subtree_totals(tree, ["n_leaves", "saved_tokens"]), _NODE).join(digests, ["depth", "k1", "k2"], "left")
    return found.selectExpr("conv conv_id", "cast(depth as long) depth", "parent parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                            "coalesce(ends_sha256, sha2('', 256)) ends_sha256")
