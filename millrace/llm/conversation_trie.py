"""A trie of the turns that conversations start with, built as a burst trie.

Conversations start out in one container.  A container that holds too many is burst:
its common turns become trie heads, and its members move to containers of their own
by their next turn.  What remains fits a task: every container is sorted by its
members' turns and swept once into nodes.  Heads are summed from the containers
below them.

A turn is written as the digest of role and text followed by the text's size, so a
conversation is one string, and strings sort as their sequences of turns do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.session import materialize, ship_with_tasks

ship_with_tasks(__name__)

TURN = 40
ID_RANGE = 1 << 16
NODE_COLUMNS = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
                "saved_tokens long, ends_sha256 string")
SWEPT = NODE_COLUMNS + ", path string, ended boolean"


def _turn_key() -> Column:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return F.concat(F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary")),
                    F.lpad(F.hex(F.octet_length(text)), 8, "0"))


def turn_strings(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """(``path``, ``id_range``, ``ids``, ``n``, ``least``): equal conversations, a range of ids at a time."""
    keyed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", _turn_key().alias("key")).alias("keyed"))
    if ids is not None:
        keyed = keyed.unionByName(ids.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")),
                                  allowMissingColumns=True)
    path = F.array_join(F.transform(F.sort_array(F.collect_list("keyed")), lambda turn: turn["key"]), "")
    return (keyed.groupBy("conv_id").agg(path.alias("path"))
            .groupBy("path", F.floor(F.col("conv_id") / ID_RANGE).alias("id_range"))
            .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
            .select("path", "id_range", F.array_join("ids", ",").alias("ids"), F.size("ids").cast("long").alias("n"),
                    F.col("ids")[0].alias("least")))


def containers(records: DataFrame, limit: int) -> DataFrame:
    """``records`` with the ``head`` of their container, bursting those with more than ``limit``.

    The turns that a whole container shares are those that its first and its last
    member share, so every burst splits it, however long they are.  Members that end
    where a container is burst are set apart as ``ended``.
    """
    waiting = materialize(records.withColumns({"head": F.lit(""), "ended": F.lit(False)}), "containers")
    settled = []
    while True:
        shared = F.expr(f"size(filter(sequence(0, length(first) div {TURN}), "
                        f"d -> d > 0 and left(first, {TURN} * d) = left(last, {TURN} * d)))")
        oversized = materialize(
            waiting.where("not ended").groupBy("head").agg(F.count("*").alias("members"), F.min("path").alias("first"),
                                                           F.max("path").alias("last"))
            .where((F.col("members") > limit) & (F.col("first") < F.col("last")))
            .select("head", (shared * TURN).alias("shared"), F.lit(False).alias("ended")), "oversized")
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, settled, waiting)
        placed = waiting.join(oversized, ["head", "ended"], "left")
        settled.append(placed.where("shared is null").select(waiting.columns))
        waiting = materialize(
            placed.where("shared is not null")
            .withColumns({"head": F.expr(f"left(path, shared + {TURN})"), "ended": F.length("path") == F.col("shared")})
            .select(waiting.columns), "containers")


class _Node:
    def __init__(self, depth: int, size: int):
        self.depth, self.size, self.least, self.n, self.leaves, self.saved = depth, size, None, 0, 0, 0
        self.children, self.below, self.ends = 0, [], None

    def take(self, least: int, n: int) -> None:
        self.least = least if self.least is None else min(self.least, least)
        self.n += n

    def row(self, parent: int | None, path: str | None = None, ended: bool = False) -> tuple:
        return (self.least, self.depth, parent, self.n, self.children, self.leaves, self.saved,
                (self.ends or hashlib.sha256()).hexdigest(), path, ended)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted containers.

    Only the nodes on the way to the current conversation are open.  A closed node
    waits for its parent to close, whose smallest member it names.  The top node of a
    container comes with its ``path``, to be placed below the trie heads.
    """
    schema = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}[kind])
                        for name, kind in (column.split() for column in SWEPT.split(", "))])
    rows, stack, container, previous = [], [], (None, False), ""

    def close(depth: int) -> None:
        while stack and stack[-1].depth > depth:
            node = stack.pop()
            node.leaves = node.leaves or 1
            node.saved += (node.n - 1) * node.size
            rows.extend(child.row(node.least) for child in node.below)
            node.below = []
            if stack:
                parent = stack[-1]
                parent.take(node.least, node.n)
                parent.children += 1
                parent.leaves += node.leaves
                parent.saved += node.saved
                parent.below.append(node)
            else:
                rows.append(node.row(None, *container))

    def flushed() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)],
                                           schema=schema)
        rows.clear()
        return batch

    for batch in batches:
        for head, ended, path, ids, n, least in zip(*(column.to_pylist() for column in batch.columns)):
            if (head, ended) != container:
                close(-1)
                container = head, ended
                stack.append(_Node(len(head) // TURN, int(head[-8:] or "0", 16)))
            elif path != previous:
                same = len(head) // TURN
                while previous[TURN * same:TURN * (same + 1)] == path[TURN * same:TURN * (same + 1)]:
                    same += 1
                close(same)
            for depth in range(stack[-1].depth + 1, len(path) // TURN + 1):
                stack.append(_Node(depth, int(path[TURN * depth - 8:TURN * depth], 16)))
            node = stack[-1]
            node.take(least, n)
            if node.ends is None:
                node.ends = hashlib.sha256(ids.encode())
            else:
                node.ends.update(b"," + ids.encode())
            previous = path
            if len(rows) >= 10_000:
                yield flushed()
    close(-1)
    if rows:
        yield flushed()


def _ancestors(key: str) -> Column:
    """Every beginning of the path ``key``, itself included, with its ``depth``."""
    return F.expr(f"inline(transform(sequence(0, length({key}) div {TURN}), "
                  f"d -> struct(int(d) as depth, left({key}, {TURN} * d) as head)))")


def trie_heads(tops: DataFrame) -> DataFrame:
    """Nodes above the containers, summed from the ``tops`` of those, with their ``head`` path."""
    at_burst = (tops.withColumn("above", F.expr(f"if(ended, path, left(path, length(path) - {TURN}))"))
                .groupBy("above").agg(
                    F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
                    F.expr("sum(if(ended, 0, n_leaves))").alias("n_leaves"),
                    F.expr("sum(if(ended, 0, saved_tokens))").alias("saved_tokens"),
                    F.expr("count_if(not ended)").alias("n_children"),
                    F.expr("max(if(ended, ends_sha256, null))").alias("ends_sha256")))
    here = F.expr(f"depth = length(above) div {TURN}")
    heads = (at_burst.select("*", _ancestors("above")).groupBy("head", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_below"), F.sum(F.when(here, F.col("n_children")).otherwise(0)).alias("tops"),
        F.max(F.when(here, F.col("ends_sha256"))).alias("ends_sha256")))
    heads = materialize(heads.withColumn("own", F.expr(
        "(n_convs - 1) * if(head = '', 0, cast(conv(right(head, 8), 16, 10) as bigint))")), "trie-heads")
    below = (heads.select("own", F.col("head").alias("low"), _ancestors("head")).groupBy("head").agg(
        F.sum("own").alias("own_below"),
        F.sum(F.expr(f"if(length(low) = length(head) + {TURN}, 1, 0)")).alias("heads_below")))
    return heads.join(below, "head").select(
        "head", "conv_id", F.col("depth").cast("long").alias("depth"), "n_convs",
        (F.col("tops") + F.col("heads_below")).alias("n_children"), "n_leaves",
        (F.col("saved_below") + F.col("own_below")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, container_limit: int = 10_000) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node at depth d stands for the first d turns; the root has depth 0 and all
    conversations.  ``conv_id`` is a node's smallest member and ``parent_conv_id`` that
    of its parent; ``n_leaves`` and ``saved_tokens`` (bytes of the last turn for every
    member but one) cover the node and all below it; ``ends_sha256`` digests the ids of
    the conversations that end there.

    Turns are ordered by ``turn``, a missing one first, ties by content.  A missing role
    or text is empty.  Rows without ``conv_id`` belong to no conversation.  ``ids`` names
    conversations that count even without turns.  Other columns are ignored; without
    conversations there are no nodes.

    A conversation is held in one task as 40 bytes a turn, and a container as up to
    ``container_limit`` different conversations.  Equal conversations are one member,
    whatever their number.
    """
    placed = containers(turn_strings(turns, ids), container_limit)
    swept = materialize(placed.repartition("head").sortWithinPartitions("head", "ended", "path", "id_range")
                        .select("head", "ended", "path", "ids", "n", "least").mapInArrow(_sweep, SWEPT), "trie-nodes")
    tops = swept.where("path <> '' or ended")
    heads = materialize(trie_heads(tops), "trie-heads")
    columns = [column.split()[0] for column in NODE_COLUMNS.split(", ")]
    parents = heads.select(F.col("head").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    above = F.expr(f"if(length(head) > 0, left(head, length(head) - {TURN}), null)").alias("above")
    under_heads = (tops.where("not ended").withColumnRenamed("path", "head").select(*heads.columns, above)
                   .unionByName(heads.select("*", above)).join(parents, "above", "left"))
    return swept.where("path is null or (path = '' and not ended)").select(columns).unionByName(under_heads.select(columns))
