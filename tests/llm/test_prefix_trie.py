"""The tree of beginnings against one built conversation by conversation. All turns are made up."""

import random
from collections import defaultdict

import pytest

from eventsieve.llm import ordered
from eventsieve.llm.prefix_trie import KEY, prefix_trie


def tree_of(talks):
    """Per beginning: least conversation, depth, parent's, members, children, leaves, bytes saved, ends."""
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted(
        (min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), len(children[node]), leaves[node], saved[node],
         sorted(c for c in convs if talks[c] == node))
        for node, convs in members.items()
    )


@pytest.mark.parametrize("piece", [1, 9])
def test_tree_of_beginnings(spark, monkeypatch, piece):
    monkeypatch.setattr(ordered, "PIECE_BITS", piece)
    random.seed(piece)
    talks = {}
    for c in random.sample(range(1000), 150):
        length = 600 if len(talks) in (3, 4) else random.randrange(7)
        talks[c] = tuple((random.choice(["user", "assistant", ""]), random.choice(["Hi.", "Hé!", ""])) for _ in range(length))
    same = random.choice([t for t in talks.values() if len(t) == 4])
    talks |= {c: same for c in range(2000, 2060)}
    rows = [(c, None if t == 0 else t, r or None, x or None, 1) for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    rows.append((None, 1, "user", "Whose is this?", 1))
    random.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*talks, None]], "conv_id long")
    trie = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int"), ids)
    ends = defaultdict(list)
    for r in trie.ends.collect():
        ends[r["key1"], r["key2"]].append(r["end"])
    found = []
    for r in trie.nodes.collect():
        parent = -1 if r["parent_conv_id"] is None else r["parent_conv_id"]
        found.append((r["conv_id"], r["depth"], parent, r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"], sorted(ends[r["key1"], r["key2"]])))
    assert sorted(found) == tree_of(talks)


def test_no_conversations(spark):
    trie = prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert trie.nodes.count() == 0 and trie.ends.count() == 0 and trie.nodes.columns[:2] == KEY
