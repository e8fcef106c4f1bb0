"""The prefix trie of a corpus of conversations: which openings they share, and what sharing saves.

Conversations are sorted by their turns, so that those with a common opening stand side by side and the
turns that neighbours share say how deep their paths part.  Each task takes such links between neighbours
in descending depth and joins the two groups of conversations on either side (union-find): the nodes
below the link are then complete, and the join is the node where they branch.

Conversations are taken in stretches of bounded size.  Only the path of the first and of the last
conversation of a stretch may go on in another one.  All else is final; these paths, which carry the sums
of the finished branches on them, are put together in one pass that holds a single path at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendhouse.llm.batches import small_batches
from trendhouse.operators.materialize import materialize

#: Conversations and turns that a stretch holds at most, but for a longer conversation.
STRETCH = 400_000
_DIGEST = 16  # bytes that stand for a turn

_NODE = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    ("parent_edge", pa.int64())])
#: Nodes that may go on elsewhere have a number, ``edge``, and what is needed to put them together.
_OPEN_NODE = pa.schema([*_NODE, ("edge", pa.int64()), ("turn", pa.binary()), ("n_chars", pa.int64()), ("ends", pa.string())])
_COLUMNS = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
            "saved_tokens long, ends_sha256 string, parent_edge long")


def _digest(turn: Column) -> Column:
    role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _shared_turns(one: bytes, other: bytes) -> int:
    depth, longest = 0, min(len(one), len(other))
    while depth < longest and one[depth : depth + _DIGEST] == other[depth : depth + _DIGEST]:
        depth += _DIGEST
    return depth // _DIGEST


def _grow(paths: list[bytes], chars: list[list[int]], ids: list[list[int]], edge: int) -> list[tuple]:
    """Nodes of the trie over a stretch of distinct, sorted paths; ``edge`` numbers its open nodes.

    A group of neighbouring paths is named by its first one.  All lists below are by that name.
    """
    count = len(paths)
    shared = [0, *map(_shared_turns, paths, paths[1:])]
    group = list(range(count))
    last, low = list(range(count)), [some[0] for some in ids]
    top = [len(path) // _DIGEST for path in paths]  # depth of the node at which the group stands
    ends = {(name, depth): ",".join(map(str, some)) for (name, depth), some in zip(enumerate(top), ids)}
    members, children, leaves, saved = [len(some) for some in ids], [0] * count, [0] * count, [0] * count
    below: list[list[int]] = [[] for _ in paths]  # nodes whose parent is the one at which the group stands
    nodes: list[tuple] = []
    parents: list[int | None] = []

    def climb(name: int, depth: int) -> None:
        """Complete the nodes of a group that lie deeper than ``depth``."""
        is_open = name == 0 or last[name] == count - 1
        for at in range(top[name], depth, -1):
            for child in below[name]:
                parents[child] = len(nodes)
            below[name] = [len(nodes)]
            parents.append(None)
            n_chars = chars[name][at - 1] if at else 0
            if not is_open:
                leaves[name] = leaves[name] or 1
                saved[name] += (members[name] - 1) * n_chars
            nodes.append((is_open, name, at, low[name], members[name], children[name], leaves[name], saved[name], n_chars))
            # An open node is added to its parent when it is complete.
            children[name] = 0 if is_open else 1
            if is_open:
                leaves[name] = saved[name] = 0

    def find(name: int) -> int:
        while group[name] != name:
            group[name] = name = group[group[name]]
        return name

    for right in sorted(range(1, count), key=lambda place: -shared[place]):
        left, depth = find(right - 1), shared[right]
        climb(left, depth)
        climb(right, depth)
        group[right], top[left], last[left], low[left] = left, depth, last[right], min(low[left], low[right])
        for sums in (members, children, leaves, saved):
            sums[left] += sums[right]
        below[left] += below[right]
    climb(0, -1)

    # The first path from its root down, then what the last path has of its own.
    in_order = sorted((number for number, node in enumerate(nodes) if node[0]), key=lambda number: nodes[number][1:3])
    edges = {number: edge + place for place, number in enumerate(in_order)}
    rows = []
    for number, (is_open, name, at, conv_id, n_convs, n_children, n_leaves, saved_tokens, n_chars) in enumerate(nodes):
        parent, own_ends = parents[number], ends.get((name, at), "")
        rows.append((
            conv_id, at, None if parent is None or parent in edges else nodes[parent][3], n_convs, n_children, n_leaves,
            saved_tokens, None if is_open else _sha256(own_ends), edges.get(parent), edges.get(number),
            paths[name][(at - 1) * _DIGEST : at * _DIGEST] if is_open and at else None, n_chars, own_ends if is_open else None))
    return rows


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def _grow_stretches(stretch: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge, size = TaskContext.get().partitionId() << 40, 0
    paths, chars, ids = [], [], []
    for batch in (small for large in batches for small in small_batches(large)):
        for conv_id, path, lengths in zip(*(column.to_pylist() for column in batch.columns)):
            if size and size + len(lengths) >= stretch:
                rows = _grow(paths, chars, ids, edge)
                yield _batch(rows, _OPEN_NODE)
                edge, size, paths, chars, ids = edge + len(rows), 0, [], [], []
            if paths and paths[-1] == path:
                ids[-1].append(conv_id)
                size += 1
            else:
                paths.append(path)
                chars.append(lengths)
                ids.append([conv_id])
                size += 1 + len(lengths)
    if paths:
        yield _batch(_grow(paths, chars, ids, edge), _OPEN_NODE)


class _Open:
    """A node on the current path, summed up over the stretches that share it."""

    def __init__(self, turn: bytes, n_chars: int):
        self.turn, self.n_chars, self.edges = turn, n_chars, []
        self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.any_ends = hashlib.sha256(), False

    def add(self, edge: int, conv_id: int, n_convs: int, n_children: int, n_leaves: int, saved: int, ends: str) -> None:
        self.edges.append(edge)
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved += saved
        if ends:
            self.ends.update((("," if self.any_ends else "") + ends).encode())
            self.any_ends = True


def _join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the open nodes of all stretches together, in their order; gives a row for each ``edge``.

    The first row of a node has all about it, the others just its ``conv_id``.
    """
    schema = pa.schema([*_NODE, ("edge", pa.int64())])
    path: list[_Open] = []
    rows: list[tuple] = []

    def complete(depth: int) -> None:
        while len(path) > depth:
            node = path.pop()
            node.saved += (node.n_convs - 1) * node.n_chars
            node.n_leaves = node.n_leaves or 1
            if path:
                path[-1].n_children += 1
                path[-1].n_leaves += node.n_leaves
                path[-1].saved += node.saved
            rows.append((node.conv_id, len(path), None, node.n_convs, node.n_children, node.n_leaves, node.saved,
                         node.ends.hexdigest(), path[-1].edges[0] if path else None, node.edges[0]))
            rows.extend((node.conv_id, *[None] * 8, edge) for edge in node.edges[1:])

    for batch in (small for large in batches for small in small_batches(large)):
        for depth, turn, n_chars, *sums in zip(*(column.to_pylist() for column in batch.columns)):
            if len(path) <= depth or path[depth].turn != turn:
                complete(depth)
                path.append(_Open(turn, n_chars))
            path[depth].add(*sums)
        yield _batch(rows, schema)
        rows.clear()
    complete(0)
    yield _batch(rows, schema)


def conversation_trie(conversations: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One row for each distinct opening of the conversations, from the empty one (``depth`` 0) on.

    ``conversations`` has ``conv_id`` and ``turns``, an array of structs with ``role`` and ``text``; other
    columns are left out.  A node is named by ``conv_id``, the lowest id among the conversations that begin
    with it, and ``depth``, its number of turns: those turns of that conversation are the opening.

    ``n_convs`` conversations begin with it.  ``n_children`` and ``n_leaves`` count the nodes one turn deeper
    and the childless nodes in its subtree, itself included.  ``saved_tokens`` is how many characters needn't
    be read again if each node of the subtree is processed once.  ``ends_sha256`` digests the ids of the
    conversations that end here, in ascending order with commas between; a digest, as a conversation may be
    repeated more often than a row can list.

    Null roles, texts and turns count as empty ones, and null ``turns`` as none.  Rows without an id are left
    out, rows that repeat an id count each for itself, and without conversations there is no node.
    ``stretch`` bounds the memory of a task and has no influence on the result.
    """
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    paths = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.unhex(F.array_join(F.transform(turns, _digest), "")).alias("path"),
        F.transform(turns, lambda turn: F.length(F.coalesce(turn["text"], F.lit("")))).alias("lengths"))
    in_order = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    # Stored, as the ranges would be sampled anew on each read.
    nodes = materialize(in_order.mapInArrow(
        partial(_grow_stretches, stretch), f"{_COLUMNS}, edge long, turn binary, n_chars long, ends string"), "conversation-nodes")
    # Two paths for each stretch, whatever it holds.
    open_nodes = nodes.where("edge IS NOT NULL").repartition(1).sortWithinPartitions("edge").select(
        "depth", "turn", "n_chars", "edge", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends")
    joined = materialize(open_nodes.mapInArrow(_join_edges, f"{_COLUMNS}, edge long"), "joined-nodes")
    whole = nodes.where("edge IS NULL").select(_NODE.names).union(joined.where("depth IS NOT NULL").select(_NODE.names))
    names = joined.select(F.col("edge").alias("parent_edge"), F.col("conv_id").alias("open_parent"))
    return whole.join(names, "parent_edge", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "open_parent")).drop("parent_edge", "open_parent")
