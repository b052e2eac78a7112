"""A trie of the prefixes that conversations share.

Every distinct sequence of first turns is a node.  Conversations are numbered by
id and dealt out in shards of 1,024 neighbours.

1. Each shard indexes its turns vertically: for a position and a turn, a bitset of
   the conversations that have it there.  Going depth first, a node's bitset is cut
   with those postings; each cut is a child, and its bits are its members.
2. A prefix that several shards have is one node.  Its members add up, and one
   shard owns it.
3. Sums over subtrees are taken shard by shard over the nodes that the shard owns,
   and then added up.  So no prefix, however common, is handled in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kindling.llm.common import column, saved

SHARD = 1_024
ROOT = hashlib.md5(b"").digest()
# Rows handed on at once.
CHUNK = 20_000

NODES = {
    "shard": pa.int64(), "place": pa.int64(), "end": pa.int64(), "above": pa.int64(), "node": pa.binary(), "depth": pa.int64(),
    "bytes": pa.int64(), "conv_id": pa.int64(), "n_convs": pa.int64(), "inner": pa.bool_(), "ends": pa.string(),
}


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> list[list]:
    """The trie of a few conversations, in depth-first order; turns are (digest, bytes) and ids ascend.

    Each node is a row of ``NODES``: its place in the order, the place after its
    subtree, that of its parent (-1 for the root), and what is known of its members.
    """
    postings: dict[tuple[int, bytes], int] = {}
    for bit, own in enumerate(turns):
        for position, (digest, _) in enumerate(own):
            postings[position, digest] = postings.get((position, digest), 0) | 1 << bit
    nodes, open_ = [], [((1 << len(ids)) - 1, 0, -1, ROOT, 0)]
    while open_:
        members, depth, above, name, size = open_.pop()
        place, left, ends, children = len(nodes), members, [], []
        while left:
            first = (left & -left).bit_length() - 1
            if len(turns[first]) == depth:
                ends.append(str(ids[first]))
                left &= left - 1
                continue
            digest, length = turns[first][depth]
            child = left & postings[depth, digest]
            left ^= child
            children.append((child, depth + 1, place, hashlib.md5(name + digest).digest(), length))
        open_ += reversed(children)
        nodes.append([ids[0], place, place + 1, above, name, depth, size, ids[(members & -members).bit_length() - 1], members.bit_count(), bool(children), ",".join(ends)])
    for node in reversed(nodes):
        if node[3] >= 0:
            nodes[node[3]][2] = max(nodes[node[3]][2], node[2])
    return nodes


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of every shard; conversations arrive in the order of their ids."""
    ids, turns, nodes = [], [], []

    def ready(least: int) -> Iterator[pa.RecordBatch]:
        if len(nodes) > least:
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*nodes, strict=True), NODES.values(), strict=True)], list(NODES))
            nodes.clear()

    for batch in batches:
        for id_, own in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist(), strict=True):
            ids.append(id_)
            turns.append([(turn["digest"], turn["bytes"]) for turn in own])
            if len(ids) == SHARD:
                nodes += shard_nodes(ids, turns)
                ids, turns = [], []
                yield from ready(CHUNK)
    if ids:
        nodes += shard_nodes(ids, turns)
    yield from ready(0)


def _subtree_sums(nodes: pa.Table) -> pa.Table:
    """One shard's part in each node's children, leaves and saved bytes."""
    nodes = nodes.sort_by("place")
    end, above = nodes.column("end").to_numpy(), nodes.column("above").to_numpy()
    owned = nodes.column("owned").to_numpy(zero_copy_only=False)
    sums = []
    for values in (owned & nodes.column("leaf").to_numpy(zero_copy_only=False), np.where(owned, nodes.column("saved").to_numpy(), 0)):
        running = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        sums.append(running[end] - running[:-1])
    children = np.bincount(above[owned & (above >= 0)], minlength=len(nodes))
    ids = nodes.column("conv_id").to_numpy()
    return pa.table({
        "node": nodes.column("node"), "depth": nodes.column("depth"), "conv_id": ids, "n_convs": nodes.column("n_convs"),
        "parent_conv_id": pa.array(ids[above], mask=above < 0), "n_children": children, "n_leaves": sums[0], "saved_tokens": sums[1],
    })


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ends, whose parts arrive one after another."""
    node, digest = None, None
    for batch in batches:
        names, sums = [], []
        for name, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if name == node:
                digest.update(b",")
            else:
                if node is not None:
                    names.append(node)
                    sums.append(digest.hexdigest())
                node, digest = name, hashlib.sha256()
            digest.update(ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(sums, pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """The trie of all conversations, one row per distinct sequence of first turns.

    A conversation's turns are ordered by ``turn`` (null first), ties by
    role and then by a digest of the text; null role and text count as empty.  Rows that repeat a
    turn are turns of their own; rows without an id are left out.
    ``conversations`` may name further ids, which have no turns.

    Returns per node ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children in its subtree), ``saved_tokens`` (the
    bytes of text that members share: over the subtree, each node's last text
    times its members less one) and ``ends_sha256`` (of the ids that end here,
    ascending and joined by commas).  No conversations have no root.

    A task holds the digests of 1,024 conversations, never their texts.
    """
    role, text = F.coalesce(column(role_column), F.lit("")), F.coalesce(column(text_column), F.lit(""))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary")))
    turn = F.struct(column(turn_column).alias("turn"), role.alias("role"), digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    rows = turns.select(column(id_column).cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(column(id_column).cast("long").alias("conv_id")), allowMissingColumns=True)
    in_order = F.transform(F.sort_array(F.collect_list("turn")), lambda one: F.struct(one.digest.alias("digest"), one.bytes.alias("bytes")))
    listed = saved(rows.where("conv_id is not null").groupBy("conv_id").agg(in_order.alias("turns")), "conversations")
    schema = "shard long, place long, end long, above long, node binary, depth long, bytes long, conv_id long, n_convs long, inner boolean, ends string"
    nodes = saved(listed.orderBy("conv_id").mapInArrow(_index, schema), "shard-nodes")

    same = Window.partitionBy("node")
    members = F.sum("n_convs").over(same)
    merged = nodes.select(
        "shard", "place", "end", "above", "node", "depth", F.min("conv_id").over(same).alias("conv_id"), members.alias("n_convs"),
        (F.min("shard").over(same) == F.col("shard")).alias("owned"), (~F.bool_or("inner").over(same)).alias("leaf"), ((members - 1) * F.col("bytes")).alias("saved"),
    )
    parts = merged.groupBy("shard").applyInArrow(_subtree_sums, "node binary, depth long, conv_id long, n_convs long, parent_conv_id long, n_children long, n_leaves long, saved_tokens long")
    sums = parts.groupBy("node").agg(*[F.first(name).alias(name) for name in ("conv_id", "depth", "parent_conv_id", "n_convs")], *[F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")])
    # Shards are ranges of ids, so their ends follow each other.
    ends = nodes.where("ends != ''").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard").mapInArrow(_hash_ends, "node binary, ends_sha256 string")
    return sums.join(ends, "node", "left").drop("node").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())))
