"""The prefix trie of conversations: which of them start alike, and how many words sharing those starts saves.

Conversations are sorted by their turns over all partitions, so each partition
holds a connected part of the trie, which it keeps as balanced parentheses. Only the
nodes on the way to a partition's first and last conversation (its spines) can also
be in other partitions. Those few are merged afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from annalist.llm.common import WORD, materialised, small_side
from annalist.llm.parentheses import Parentheses

#: What is known of a node.
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: What a partition also says of the nodes on its spines, and of their children.
SPINE = "part int, key binary, parent_key binary, words long, on_first boolean, on_last boolean, last_depth long, ends array<long>"
ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
NOTHING = sha256(b"").hexdigest()
#: Bytes of the digest that stands for a turn.
TURN_BYTES = 16


def turn_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, path (a digest of role and text per turn, in one binary each) and words (of each turn's text)."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    whole = F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary")
    turn = F.struct(
        "turn",
        role.alias("role"),
        F.substring(F.unhex(F.sha2(whole, 256)), 1, TURN_BYTES).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).alias("words"),
    )
    rows = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        ids = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        rows = rows.unionByName(ids, allowMissingColumns=True)
    paths = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return paths.select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.words").alias("words"))


class SortedPaths:
    """A partition's conversations, sorted by path and id, as a trie."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, turns: np.ndarray, words: np.ndarray):
        rows, starts = np.arange(len(ids)), np.cumsum(lengths) - lengths
        row = np.repeat(rows, lengths)
        place = np.arange(len(turns)) - starts[row]
        # A turn opens a node unless the conversation before has the same turns up to it.
        before = row > 0
        before[before] = place[before] < lengths[row[before] - 1]
        same = before.copy()
        same[before] = turns[before.nonzero()[0]] == turns[starts[row[before] - 1] + place[before]]
        shared = lengths.copy()
        np.minimum.at(shared, row[~same], place[~same])
        new = place >= shared[row]

        closing = np.r_[0, lengths[:-1] - shared[1:], lengths[-1] + 1]
        opening = np.r_[lengths - shared, 0]
        signs = np.repeat(np.tile([False, True], len(ids) + 1), np.stack([closing, opening], 1).ravel())
        tree = Parentheses(np.r_[True, signs])  # the root opens first and closes last
        self.depth = np.r_[0, place[new] + 1]
        self.words = np.r_[0, words[new]]
        self.ids, self.stop, size = ids, tree.ends(), len(self.depth)
        self.last_node = np.cumsum(lengths - shared)  # where each conversation ends
        nodes = np.arange(size)
        first, stop = (np.searchsorted(self.last_node, x) for x in (nodes, self.stop))
        self.n_convs = stop - first
        self.conv_id = np.minimum.reduceat(np.r_[ids, ids[-1]], np.stack([first, stop], 1).ravel())[::2]
        leaves = np.r_[0, np.cumsum(tree.leaves())]
        self.n_leaves = leaves[self.stop] - leaves[:-1]
        saved = np.r_[0, np.cumsum((self.n_convs - 1) * self.words)]
        self.saved = saved[self.stop] - saved[:-1]
        # A node's parent is the last node before it that lies one step less deep.
        by_depth = np.lexsort([nodes, self.depth])
        rank = self.depth[by_depth] * size + by_depth
        self.parent = by_depth[np.searchsorted(rank, (self.depth - 1) * size + nodes) - 1]
        self.parent[0] = -1
        self.n_children = np.bincount(self.parent[1:], minlength=size)

    def ending_at(self, node: int) -> np.ndarray:
        """The ids of the conversations that end at a node, in order."""
        first, stop = np.searchsorted(self.last_node, [node, node + 1])
        return self.ids[first:stop]

    def way_to(self, node: int) -> list[int]:
        """The nodes from the root to this one."""
        way = []
        while node >= 0:
            way.append(node)
            node = int(self.parent[node])
        return way[::-1]


def id_digest(ids: np.ndarray) -> str:
    return sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def _part_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one sorted partition; those on its spines come with what a merge needs."""
    table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
    if table is None:
        return
    paths, words = (table.column(c).combine_chunks() for c in ("path", "words"))
    lengths = paths.value_lengths().to_numpy().astype(np.int64)
    turns = np.frombuffer(b"".join(paths.flatten().to_pylist()), f"V{TURN_BYTES}")
    trie = SortedPaths(table.column("conv_id").to_numpy(), lengths, turns, words.flatten().to_numpy().astype(np.int64))
    size, ends = len(trie.depth), trie.last_node
    digests = np.full(size, NOTHING, object)
    keys: dict[int, bytes] = {}
    sides = []
    for row in (0, len(ends) - 1):
        way, path = trie.way_to(int(ends[row])), sha256()
        for node, turn in zip(way, [b"", *paths[row].as_py()]):
            path.update(turn)
            keys[node] = path.digest()
        sides.append(np.isin(np.arange(size), way))
    members: list = [None] * size
    for node in np.unique(ends).tolist():
        if node in keys:
            members[node] = trie.ending_at(node)
        else:
            digests[node] = id_digest(trie.ending_at(node))
    parent_ids = [None if p < 0 or p in keys else int(trie.conv_id[p]) for p in trie.parent.tolist()]
    columns = [trie.conv_id, trie.depth, parent_ids, trie.n_convs, trie.n_children, trie.n_leaves, trie.saved, digests]
    columns += [np.full(size, TaskContext.get().partitionId(), np.int32), [keys.get(i) for i in range(size)]]
    columns += [[keys.get(p) for p in trie.parent.tolist()], trie.words, *sides, np.full(size, lengths[-1]), members]
    fields = [field.split() for field in f"{NODE}, {SPINE}".split(", ")]
    kinds = [ARROW.get(kind, pa.list_(pa.int64())) for _, kind in fields]
    whole = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [name for name, _ in fields])
    for start in range(0, size, 50_000):
        yield whole.slice(start, 50_000)


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """key and digest of the ids that end there; they stream by in order, sorted by key and partition."""
    last, digest = None, None
    for batch in batches:
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(2)):
            text = ",".join(map(str, ids.values.to_numpy().tolist())).encode()
            if key == last:
                digest.update(b"," + text)
                continue
            if digest:
                yield pa.RecordBatch.from_pydict({"key": [last], "ends_sha256": [digest.hexdigest()]})
            last, digest = key, sha256(text)
    if digest:
        yield pa.RecordBatch.from_pydict({"key": [last], "ends_sha256": [digest.hexdigest()]})


def _counted_twice(spine: DataFrame) -> DataFrame:
    """What neighbouring partitions both count, per node that they share.

    A partition's last path and the next one's first path have their first nodes in
    common. Each of these but the deepest is counted twice among its parent's children,
    the words of each are saved once more, and where the last path ends at the deepest
    common node, that node was a leaf there but either is none or is counted again.
    """
    session = spine.sparkSession
    parts = sorted(row.part for row in spine.select("part").distinct().collect())  # one number per partition
    following = session.createDataFrame(list(zip(parts, parts[1:])), "part int, next int")
    left = spine.filter("on_last").join(F.broadcast(following), "part").select("next", "key", "depth", "words", "last_depth")
    right = spine.filter("on_first").select(F.col("part").alias("next"), "key")
    border = Window.partitionBy("next")
    deepest = F.max("depth").over(border)
    below = F.sum("words").over(border.orderBy(F.desc("depth")))
    return left.join(right, ["next", "key"]).select(
        "key",
        F.when(F.col("depth") < deepest, -1).otherwise(0).alias("n_children"),
        F.when(F.col("last_depth") == deepest, -1).otherwise(0).alias("n_leaves"),
        below.alias("saved_tokens"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct start of a conversation, from the empty one (depth 0) to whole conversations.

    ``turns`` has conv_id (an integer), turn, role and text. Turns are ordered by
    number (NULL first), then by role and a digest of the text. NULL roles and texts
    are empty, rows that repeat a turn are turns of their own, and rows without a
    conv_id are left out. ``conversations`` may name further conv_ids that have no turns.
    No conversations give no rows. A partition holds 16 bytes for each turn of its
    conversations, so a conversation must fit there.

    conv_id is the smallest of the n_convs conversations that start so, parent_conv_id
    that of the start without the last turn. n_leaves counts the starts in the subtree
    that no conversation continues. saved_tokens are the words that need not be read
    again in the subtree if equal starts are read once. ends_sha256 is a digest of the
    ascending ids of the conversations that have just these turns.
    """
    paths = materialised(turn_paths(turns, conversations))
    in_order = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    found = materialised(in_order.mapInArrow(_part_nodes, f"{NODE}, {SPINE}"))
    names = [field.split()[0] for field in NODE.split(", ")]
    spine = found.filter("key is not null")
    ends = spine.filter("ends is not null").select("key", "part", "ends").repartition("key").sortWithinPartitions("key", "part")
    digests = ends.mapInArrow(_end_digests, "key binary, ends_sha256 string")

    merged = (
        spine.unionByName(_counted_twice(spine), allowMissingColumns=True)
        .groupBy("key")
        .agg(
            *[F.min(name).alias(name) for name in ("conv_id", "depth", "parent_key")],
            *[F.sum(name).cast("long").alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        )
        .join(digests, "key", "left")
        .fillna(NOTHING, "ends_sha256")
    )
    merged = materialised(merged)
    parents = small_side(merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("merged_parent")))
    nodes = found.filter("key is null").unionByName(merged, allowMissingColumns=True).join(parents, "parent_key", "left")
    return nodes.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "merged_parent")).select(names)
