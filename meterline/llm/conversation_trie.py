"""The prefix trie of a set of conversations, and what sharing its prefixes would save.

Conversations that open with the same turns share the nodes of those turns. Training or
serving them with one copy of each node saves the repeated ones; the trie says how many.

Each conversation becomes a row of turn ids. The rows are dealt out by range, so a shard
holds neighbours in turn order, and numpy sorts each shard as matrices of turn ids, a few
turns at a time and padded to that width. Where a column, or one before it, differs from
the row above, a node starts; reductions over those starts give every node's figures.
Only the nodes on the path of a shard's first or last row can have members in other
shards. These few are summed over the shards and joined to the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.documents import SALTS, materialize
from meterline.sources.tables import read_table

#: Turns sorted at a time. A shard's memory follows its turns, not its longest conversation.
WIDTH = 8
#: Conversations in a shard, about.
SHARD_ROWS = 50_000
#: Opening turns that ``with_shared_openings`` may take over.
MOST_OPENING = 5
_PAD = np.iinfo(np.int64).min

#: What a shard tells about a node. ``kind`` is node, edge (other shards may have members
#: of it too) or end (a conversation that ends at an edge).
NODE = pa.schema(
    [("kind", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary())]
    + [
        (name, pa.int64())
        for name in (
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "chars"
        )
    ]
    + [("ends_sha256", pa.string())]
)
NODES = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else f.type}" for f in NODE)
PATH = pa.schema([("conv_id", pa.int64()), ("ids", pa.list_(pa.int64())), ("chars", pa.list_(pa.int64()))])
NO_IDS = hashlib.sha256().hexdigest()
RESULT = [
    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
]


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id, path``: a conversation's turns in order, as (two hashes, code points).

    Turns go by ``turn``, NULL first; turns with equal numbers by role, then by the first 40
    characters of the text, then by hash. A NULL role or text counts as empty. Rows without
    a ``conv_id`` belong to no conversation. Whole texts never move: a conversation meets in
    one task with some 100 bytes a turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    first = F.greatest(F.xxhash64(role, text), F.lit(_PAD + 1))
    second = F.greatest(F.xxhash64(F.lit(1), text, role), F.lit(_PAD + 1))
    turn = F.struct(
        F.col("turn").alias("turn"),
        role.alias("role"),
        F.left(text, F.lit(40)).alias("start"),
        first.alias("a"),
        second.alias("b"),
        F.char_length(text).alias("n"),
    )
    ordered = F.sort_array(F.collect_list(turn))
    return (
        turns.where("conv_id IS NOT NULL")
        .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(F.transform(ordered, lambda t: F.struct(t["a"], t["b"], t["n"])).alias("path"))
    )


def with_shared_openings(paths: DataFrame) -> DataFrame:
    """Conversations whose first turns are those of the first one of their hundred.

    Conversation c opens with the first h turns of conversation c - c % 100 and goes on with
    its own after its first h, where h is crc32 of the decimal c, modulo 6. This is how chats
    begun from one shared prompt look.
    """
    h = (F.crc32(F.col("conv_id").cast("string")) % (MOST_OPENING + 1)).cast("int")
    openings = paths.where("conv_id % 100 = 0").select(
        F.col("conv_id").alias("opening_id"), F.slice("path", 1, MOST_OPENING).alias("opening")
    )
    opening = F.slice(F.coalesce("opening", F.slice("path", 1, 0)), F.lit(1), h)
    own = F.slice("path", h + 1, F.greatest(F.size("path"), F.lit(1)))
    return paths.join(openings, F.expr("conv_id - conv_id % 100") == F.col("opening_id"), "left").select(
        "conv_id", F.concat(opening, own).alias("path")
    )


def prefix_keys(ids: np.ndarray) -> list[bytes]:
    """A key for each prefix of one row of turn ids, the empty one first."""
    keys = [b"\0" * 16]
    for turn in ids:
        keys.append(hashlib.blake2b(keys[-1] + turn.tobytes(), digest_size=16).digest())
    return keys


def shard_nodes(conv: np.ndarray, sizes: np.ndarray, ids: np.ndarray, chars: np.ndarray) -> list[dict]:
    """The trie of some conversations: for each depth, arrays with a value per node.

    ``ids`` (two columns) and ``chars`` hold the turns of all rows one after the other, and
    ``sizes`` their number in each row. ``ended`` are the rows that end at this depth, by
    node (``ended_at``) and ``conv_id``; ``edges`` the nodes of the first and the last row.
    """
    outer = np.array([0, len(conv) - 1])

    offset = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
    order = np.argsort(conv, kind="stable")
    node = np.zeros(len(conv), np.int64)  # each row's node at the depth reached
    ended = order[sizes[order] == 0]
    levels = [
        {
            "parent": np.zeros(1, np.int64),
            "conv_id": conv[order[:1]],
            "n_convs": np.array([len(conv)]),
            "chars": np.zeros(1, np.int64),
            "edges": np.zeros(2, np.int64),
            "ended": ended,
            "ended_at": node[ended],
        }
    ]
    for start in range(0, int(sizes.max(initial=0)), WIDTH):
        rows = order[sizes[order] > start]
        place = start + np.arange(WIDTH)
        there = place < sizes[rows][:, None]
        turns = np.where(there, offset[rows][:, None] + place, 0)
        matrix = np.where(there[:, :, None], ids[turns], _PAD).reshape(len(rows), 2 * WIDTH)
        by = np.lexsort((conv[rows], *matrix.T[::-1], node[rows]))
        rows, there, turns, matrix = rows[by], there[by], turns[by], matrix[by]
        differs = (matrix[1:] != matrix[:-1]).reshape(-1, WIDTH, 2).any(axis=2)
        differs[:, 0] |= node[rows[1:]] != node[rows[:-1]]
        starts = np.ones((len(rows), WIDTH), bool)
        starts[1:] = np.logical_or.accumulate(differs, axis=1)
        for k in range(WIDTH):
            here = np.flatnonzero(there[:, k])
            if not len(here):
                break
            members, new = rows[here], starts[here, k]
            heads = np.flatnonzero(new)
            level = {
                "parent": node[members[heads]],
                "conv_id": np.minimum.reduceat(conv[members], heads),
                "n_convs": np.diff(np.append(heads, len(members))),
                "chars": chars[turns[here[heads], k]],
            }
            node[members] = np.cumsum(new) - 1
            ended = members[sizes[members] == start + k + 1]
            ended = ended[np.lexsort((conv[ended], node[ended]))]
            edges = node[outer[sizes[outer] > start + k]]
            levels.append(level | {"edges": edges, "ended": ended, "ended_at": node[ended]})
        order = rows
    return levels


def _count_inside(levels: list[dict]) -> None:
    """Give each node the children, leaves and saved characters below it, edges left out."""
    for level in levels:
        level["inner"] = np.ones(len(level["conv_id"]), bool)
        level["inner"][level["edges"]] = False
        level["saved_tokens"] = np.where(level["inner"], (level["n_convs"] - 1) * level["chars"], 0)
        level["n_children"] = np.zeros(len(level["conv_id"]), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        level = levels[k]
        level["n_leaves"] = level.get("n_leaves", 0) + (level["inner"] & (level["n_children"] == 0))
        if k:
            above, inner = levels[k - 1], level["inner"]
            above["n_leaves"] = np.zeros(len(above["conv_id"]), np.int64)
            np.add.at(above["n_children"], level["parent"][inner], 1)
            for name in ("n_leaves", "saved_tokens"):
                np.add.at(above[name], level["parent"][inner], level[name][inner])


def id_digest(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def _batch(columns: dict, rows: int) -> pa.RecordBatch:
    empty = {f.name: pa.nulls(rows, f.type) for f in NODE if f.name not in columns}
    return pa.RecordBatch.from_pydict({f.name: (columns | empty)[f.name] for f in NODE}, schema=NODE)


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard, whose rows arrive in turn order."""
    table = pa.Table.from_batches(batches, PATH)
    if not table.num_rows:
        return
    conv, flat = table["conv_id"].to_numpy(), table["ids"].combine_chunks()
    sizes = flat.value_lengths().to_numpy().astype(np.int64) // 2
    ids = flat.flatten().to_numpy().reshape(-1, 2)
    levels = shard_nodes(conv, sizes, ids, table["chars"].combine_chunks().flatten().to_numpy())
    _count_inside(levels)

    stop = np.cumsum(sizes)
    paths = [prefix_keys(ids[stop[r] - sizes[r] : stop[r]]) for r in (0, len(conv) - 1)]
    above: dict[int, bytes] = {}
    for depth, level in enumerate(levels):
        rows = len(level["conv_id"])
        keys = dict(zip(level["edges"].tolist(), [p[depth] for p in paths if depth < len(p)], strict=True))
        bounds = np.searchsorted(level["ended_at"], np.arange(rows + 1))
        ends = [conv[level["ended"][a:b]] for a, b in zip(bounds, bounds[1:])]
        parents = level["parent"].tolist()
        columns = {name: level[name] for name in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "chars")}
        columns |= {
            "kind": ["edge" if i in keys else "node" for i in range(rows)],
            "key": [keys.get(i) for i in range(rows)],
            "parent_key": [above.get(p) if depth else None for p in parents],
            "depth": np.full(rows, depth),
            "parent_conv_id": levels[depth - 1]["conv_id"][level["parent"]] if depth else pa.nulls(rows, pa.int64()),
            "ends_sha256": [None if i in keys else id_digest(e) if len(e) else NO_IDS for i, e in enumerate(ends)],
        }
        yield _batch(columns, rows)
        for i, key in keys.items():
            yield _batch({"kind": ["end"] * len(ends[i]), "key": [key] * len(ends[i]), "conv_id": ends[i]}, len(ends[i]))
        above = keys


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, ends_sha256`` from rows sorted by key and ``conv_id``, one batch in memory."""
    key, digest = None, hashlib.sha256()
    names = ["key", "ends_sha256"]
    for batch in batches:
        for k, c in zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist()):
            if k != key:
                if key is not None:
                    yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], names)
                key, digest = k, hashlib.sha256(str(c).encode())
            else:
                digest.update(b",%d" % c)
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], names)


def _joined_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edge nodes with what lies below them: at most two paths per shard."""
    nodes = {n["key"]: n for b in batches for n in b.to_pylist()}
    for n in sorted(nodes.values(), key=lambda n: -n["depth"]):
        n["saved_tokens"] += (n["n_convs"] - 1) * n["chars"]
        n["n_leaves"] += n["n_children"] == 0
        n["ends_sha256"] = n["ends_sha256"] or NO_IDS
        parent = nodes.get(n["parent_key"])
        if parent:
            n["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            parent["n_leaves"] += n["n_leaves"]
            parent["saved_tokens"] += n["saved_tokens"]
    yield pa.RecordBatch.from_pylist(list(nodes.values()), schema=NODE)


def prefix_trie(spark: SparkSession, paths: DataFrame) -> DataFrame:
    """The nodes of the trie of ``paths`` (``conv_id, path``, one row per conversation).

    A node stands for a distinct sequence of first turns. Columns: ``conv_id`` (the
    smallest that starts so), ``depth``, ``parent_conv_id`` (NULL for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in the subtree), ``saved_tokens``
    (characters of all but one copy of each node's last turn, over the subtree) and
    ``ends_sha256`` (of the comma-joined ids of the conversations that end here).

    - Conversations without turns end at the root. No conversations give no nodes.
    - Turns are told apart by 128 bits of hashes.
    - Copies of one conversation may spread over many shards. Their ids are hashed in order
      in one task, as a digest must be, but as a stream.
    """
    rows = paths.select(
        "conv_id",
        F.flatten(F.transform("path", lambda t: F.array(t["a"], t["b"]))).alias("ids"),
        F.transform("path", lambda t: t["n"].cast("long")).alias("chars"),
    )
    rows = materialize(spark, rows, "conversation-paths")
    shards = -(-rows.count() // SHARD_ROWS) or 1
    dealt = rows.repartitionByRange(shards, "ids", "conv_id").sortWithinPartitions("ids", "conv_id")
    found = materialize(spark, dealt.mapInArrow(_shard, NODES), "conversation-nodes")

    ends = found.where("kind = 'end'").select("key", "conv_id")
    digests = (
        ends.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(_digests, "key binary, ends_sha256 string")
    )
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    edges = (
        found.where("kind = 'edge'")
        .groupBy("kind", "key", "parent_key", "depth", "chars")
        .agg(F.min("conv_id").alias("conv_id"), *sums)
        .join(digests, "key", "left")
        .withColumn("parent_conv_id", F.lit(None).cast("long"))
        .select(*NODE.names)
    )
    edges = materialize(spark, edges.coalesce(1).mapInArrow(_joined_edges, NODES), "conversation-edges")

    inner = found.where("kind = 'node'")
    parents = edges.select(
        F.col("key").alias("parent_key"),
        F.col("conv_id").alias("outer_conv_id"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"),
    )
    below = (
        inner.where("parent_key IS NOT NULL")
        .withColumn("salt", F.pmod(F.xxhash64("conv_id"), F.lit(SALTS)).cast("int"))
        .join(parents, ["parent_key", "salt"])
        .withColumn("parent_conv_id", F.col("outer_conv_id"))
    )
    parts = (edges, inner.where("parent_key IS NULL"), below)
    return parts[0].select(RESULT).union(parts[1].select(RESULT)).union(parts[2].select(RESULT))


def conversation_trie_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all conversations, each opened with the first turns of its hundred's first."""
    paths = conversation_paths(read_table(spark, tables_dir, "conversations"))
    return prefix_trie(spark, with_shared_openings(materialize(spark, paths, "conversations")))
