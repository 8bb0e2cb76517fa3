import hashlib
import random
import zlib

import numpy as np

from meterline.llm import conversation_trie
from meterline.llm.conversation_trie import conversation_paths, prefix_trie, with_shared_openings

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def sha(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def brute_force(rows, shared=True):
    """Every node from the sets of conversations that start with each sequence."""
    own = {}
    for conv, turn, role, text, _ in rows:
        own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [(t[2], t[3]) for t in sorted(turns)] for c, turns in own.items()}
    convs = own
    if shared:
        convs = {}
        for c, turns in own.items():
            h = zlib.crc32(str(c).encode()) % 6
            convs[c] = own.get(c - c % 100, [])[:h] + turns[h:]
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    nodes = set()
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[: len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        nodes.add((
            min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children),
            len(leaves), saved, sha(c for c in ids if len(convs[c]) == len(path)),
        ))
    return nodes


def conversations():
    """Made-up chats: shared openings, copies, missing parts and one very long chat."""
    rng = random.Random(3)
    rows = []
    for c in [*range(0, 60), *range(100, 140), *range(305, 330)]:
        for t in range(rng.choice([1, 2, 3, 9, 20])):
            rows.append((c, t, rng.choice(["user", "bot"]), rng.choice(["hi", "né", "", "why?"]), "x"))
    rows += [(c, t, "user", f"copy {t}", None) for c in range(400, 460) for t in range(4)]
    rows += [(7, None, None, None, "x"), (8, None, "user", None, "x"), (8, 0, "user", "again", "x")]
    rows += [(470, t, "user", str(t % 3), "x") for t in range(300)] + [(None, 0, "user", "lost", "x")]
    rng.shuffle(rows)
    return rows


def test_trie_equals_brute_force_over_many_shards(spark, monkeypatch):
    rows = conversations()
    turns = spark.createDataFrame(rows, SCHEMA)
    known = [r for r in rows if r[0] is not None]
    for shard_rows, shared in ((7, True), (1000, True), (13, False)):
        monkeypatch.setattr(conversation_trie, "SHARD_ROWS", shard_rows)
        paths = conversation_paths(turns)
        found = prefix_trie(spark, with_shared_openings(paths) if shared else paths).collect()
        assert len(found) == len({tuple(r) for r in found})
        assert {tuple(r) for r in found} == brute_force(known, shared)


def test_no_conversations_and_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(spark, with_shared_openings(conversation_paths(empty))).collect() == []
    # Conversation 1 takes none of its own turns: there are fewer than it leaves out.
    turnless = next(c for c in range(101, 200) if zlib.crc32(str(c).encode()) % 6 >= 1)
    one = spark.createDataFrame([(turnless, 0, "user", "hello", None)], SCHEMA)
    (root,) = prefix_trie(spark, with_shared_openings(conversation_paths(one))).collect()
    assert tuple(root) == (turnless, 0, None, 1, 0, 1, 0, sha([turnless]))


def test_every_prefix_has_its_own_key():
    keys = conversation_trie.prefix_keys(np.array([[1, 2], [3, 4]]))
    assert len(keys) == len(set(keys)) == 3
