import hashlib
import random
from collections import defaultdict

from logis.llm import prefix_trie as trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string"


def by_hand(turns, ids):
    """The nodes of the tree, each from all sequences that begin with it."""
    said = defaultdict(list)
    for conv, turn, role, text, _ in turns:
        said[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    paths = {c: tuple((r, t) for _, r, t in sorted(said[c], key=lambda x: x[0])) for c in {*said, *ids}}
    members = defaultdict(list)
    for conv, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    rows = set()
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        leaf = lambda m: not any(o[:-1] == m for o in members if o)
        ended = [c for c in convs if paths[c] == node]
        rows.add((
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), sum(1 for m in members if m and m[:-1] == node),
            sum(map(leaf, below)), sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m), hashlib.sha256(",".join(map(str, ended)).encode()).hexdigest(),
        ))
    return rows


def found(spark, turns, ids=None):
    listed = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id bigint")
    nodes = trie.with_end_digests(*trie.prefix_trie(spark.createDataFrame(turns, SCHEMA), listed))
    rows = [tuple(r) for r in nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def made_up(seed, n):
    """Short chats made up for the test, out of few texts, so that many begin alike."""
    draw = random.Random(seed)
    rows = []
    for conv in range(n):
        for turn in range(draw.choice([0, 1, 1, 2, 3, 5])):
            rows.append((conv * 3, turn, ("user", "assistant")[turn % 2], draw.choice(["yes", "no", "", None, "état", f"only {conv}"]), "x"))
    return rows


def test_trie_equals_one_built_from_all_sequences(spark):
    turns = made_up(1, 60)
    ids = [conv * 3 for conv in range(60)]
    assert found(spark, turns, ids) == by_hand(turns, ids)


def test_trie_stays_exact_when_the_sketch_is_full(spark, monkeypatch):
    monkeypatch.setattr(trie, "MOST_CELLS", 1 << 4)
    turns = made_up(2, 50)
    assert found(spark, turns) == by_hand(turns, [])


def test_trie_of_odd_turns(spark):
    turns = [
        (7, None, None, None, None), (7, 0, "user", "a", None),  # the null turn comes first
        (8, None, "", "", None), (8, 5, "user", "a", None), (8, 6, "user", "b" * 100_000, None),
        (9, 1, "us", "era", None), (10, 1, "user", "a", None), (10, 1, "user", "a", None),
    ]
    assert found(spark, turns) == by_hand(turns, [])


def test_trie_of_nothing_and_of_conversations_without_turns(spark):
    assert found(spark, []) == set()
    assert found(spark, [], [4, 3, 11]) == by_hand([], [4, 3, 11])


def test_one_conversation_copied_many_times(spark):
    turns = [(c, t, "user", f"turn {t}", None) for c in range(300) for t in range(4)]
    assert found(spark, turns) == by_hand(turns, [])
