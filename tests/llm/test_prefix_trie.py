import hashlib
from collections import defaultdict

import pytest

from dockline.llm import prefix_trie

TURNS = "conv_id bigint, turn int, role string, text string, depth int, end_id string"


def made_up_turns():
    """Conversations invented for the test: shared openings, copies, nulls, ties, a repeated row and a long one."""
    said = {1: "abcd", 2: "abce", 3: "abc", 4: "abcd", 5: "x", 6: "xy", 7: "b", 9: "abcd", 10: "abf", 12: "é" + "z" * 40, 13: "é" + "z" * 39}
    rows = [(c, i, "user" if i % 2 else None, t if t != "x" else None, 1, "k") for c, text in said.items() for i, t in enumerate(text)]
    return rows + [(5, None, "system", "first", 1, "k"), (6, 1, "user", "y", 1, "k"), (6, 1, "user", "a", 1, "k"), (None, 0, "user", "a", 1, "k")]


def expected_nodes(rows, names):
    turns = defaultdict(list, {n: [] for n in names})
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            role, text = role or "", text or ""
            content = hashlib.sha256(f"{len(role.encode())}:{role}{text}".encode()).digest()
            turns[conv_id].append((-1 if turn is None else turn, content, text))
    paths = {c: tuple((x[1], x[2]) for x in sorted(t)) for c, t in turns.items()}
    members = defaultdict(list)
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    below = lambda p: [q for q in members if q[:len(p)] == p]
    children = lambda p: sum(len(q) == len(p) + 1 for q in below(p))
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children(p), sum(not children(q) for q in below(p)),
                   sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below(p) if q),
                   hashlib.sha256(",".join(map(str, sorted(c for c in m if paths[c] == p))).encode()).hexdigest())
                  for p, m in members.items())


@pytest.mark.parametrize("tree_turns", [1, 7, 1 << 18])
def test_nodes_match_a_plain_trie(spark, tree_turns, monkeypatch):
    rows, names = made_up_turns(), [8, 11, 1]
    turns = spark.createDataFrame(rows, TURNS)
    whole = prefix_trie.prefix_trie
    monkeypatch.setattr(prefix_trie, "prefix_trie", lambda *tables: whole(*tables, tree_turns=tree_turns))
    nodes = prefix_trie.trie_digests(turns, spark.createDataFrame([(n,) for n in names], "conv_id bigint"))
    order = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, nodes.select(order).collect())) == expected_nodes(rows, names)


def test_no_conversations(spark):
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == 0 and ends.count() == 0


def test_search_trees_stay_balanced():
    tree = prefix_trie.TernaryTree()
    for turn in prefix_trie.median_order(1023):
        tree.insert([turn], [1], 1, turn)
    depth, level = 0, [tree.down[0]]
    while level:
        depth, level = depth + 1, [x for at in level for x in (tree.low[at], tree.high[at]) if x]
    assert depth == 10
