"""The tree of conversations against a brute-force count of all beginnings (made-up chat turns)."""

import hashlib
import random

from pyspark.sql import functions as F

from wardflow.llm import conversations
from wardflow.llm.conversations import id_digests, prefix_tree

TURNS = "conv_id long, turn long, role string, text string, node string"


def tree(chats):
    """(conv_id, depth, parent, n_convs, n_children, n_leaves, saved, digest of the ids that end there)"""
    chats = {c: tuple(turns) for c, turns in chats.items()}
    nodes = {t[:d] for t in chats.values() for d in range(len(t) + 1)}
    below = {n: [m for m in nodes if m[:len(n)] == n] for n in nodes}
    members = {n: [c for c, t in chats.items() if t[:len(n)] == n] for n in nodes}

    def saved(n):
        return (len(members[n]) - 1) * len(n[-1][1].encode()) if n else 0
    leaves = {n for n in nodes if len(below[n]) == 1}
    return {(min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]),
             sum(len(m) == len(n) + 1 for m in below[n]), len(leaves & set(below[n])), sum(map(saved, below[n])),
             hashlib.sha256(",".join(str(c) for c in sorted(members[n]) if chats[c] == n).encode()).hexdigest()) for n in nodes}


def built(spark, rows, members=None):
    nodes, ends = prefix_tree(spark.createDataFrame(rows, TURNS), members)
    found = nodes.join(id_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
        F.coalesce("digest", F.lit(hashlib.sha256(b"").hexdigest()))).collect()
    assert len(found) == len(set(found))
    return {tuple(r) for r in found}


def test_matches_brute_force(spark, monkeypatch):
    draw = random.Random(3)
    chats = {c * 3000: [(draw.choice(["user", "bot"]), draw.choice(["", "hi", "né"])) for _ in range(draw.randint(0, 5))] for c in range(-30, 60)}
    chats |= {7: [("user", f"t{i}") for i in range(30)], 8: [("user", f"t{i}") for i in range(30)], 9: [("user", "t0")] * 12}
    rows = [(c, i, *t, "x") for c, turns in chats.items() for i, t in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*chats, 7, None]], "conv_id long")
    assert built(spark, rows, ids) == tree(chats)
    monkeypatch.setattr(conversations, "BUSY_CHILDREN", 2)
    assert built(spark, rows, ids) == tree(chats)


def test_odd_rows(spark):
    rows = [(1, 0, "user", "b", None), (1, None, None, None, None), (1, 0, "user", "b", None), (None, 0, "user", "b", None),
            (2, 5, "", "", None), (2, 6, "user", "b", None), (3, 0, "user", "long " * 200_000, None)]
    assert built(spark, rows) == tree({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", ""), ("user", "b")], 3: [("user", "long " * 200_000)]})
    assert built(spark, []) == set()
