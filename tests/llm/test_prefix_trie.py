"""The prefix trie against one built node by node."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np

from annalist.llm.parentheses import Parentheses
from annalist.llm.prefix_trie import prefix_trie

COLUMNS = "conv_id long, turn int, role string, text string, depth string, part string"


def by_hand(conversations):
    """Every start of every conversation as a node of its own."""
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    rows = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        saved = sum((len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in below if x)
        digest = sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(not children[x] for x in below)
        rows.append((min(convs), len(node), parent, len(convs), len(children[node]), leaves, saved, digest))
    return sorted(rows, key=repr)


def check(spark, conversations, extra=()):
    rows = [(c, i, *turn, "x", "y") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows + list(extra), COLUMNS), ids)
    assert sorted(map(tuple, got.collect()), key=repr) == by_hand(conversations)


def test_equals_a_trie_built_node_by_node(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that spines are shared
    try:
        random.seed(3)
        # Made-up chat turns for the test.
        turns = [("user", "hi there"), ("assistant", "hello  you\n"), ("user", ""), ("system", "be brief please")]
        check(spark, {c: random.choices(turns, k=random.randint(0, 5)) for c in range(-5, 150)})
        check(spark, {c: turns * 3 for c in range(60)} | {99: turns * 4, 98: turns, 97: []})  # equal ones over many partitions
        check(spark, {c: [turns[0]] * (c % 9) for c in range(40)})
        check(spark, {5: turns})
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_odd_rows(spark):
    # Made-up chat turns: NULLs count as empty, NULL numbers come first, repeats are turns of their own.
    rows = [(1, 2, "user", "b", None, None), (1, None, None, "a", "x", "y"), (1, 2, "user", "b", None, None), (None, 1, "user", "z", "x", "y")]
    rows += [(2, 1, "", "a", "x", "y"), (2, 2, "user", "w " * 50_000, "x", "y"), (3, 1, None, None, None, None)]
    got = prefix_trie(spark.createDataFrame(rows, COLUMNS))
    want = by_hand({1: [("", "a"), ("user", "b"), ("user", "b")], 2: [("", "a"), ("user", "w " * 50_000)], 3: [("", "")]})
    assert sorted(map(tuple, got.collect()), key=repr) == want
    assert prefix_trie(spark.createDataFrame([], COLUMNS)).count() == 0


def test_closing_signs():
    random.seed(4)
    for size in (1, 2, 15, 300, 5000):
        signs, stack, closes = [True], [0], {}
        for _ in range(size):  # a random balanced sequence below one root
            if len(stack) > 1 and random.random() < 0.5:
                closes[stack.pop()] = len(signs)
                signs.append(False)
            else:
                stack.append(len(signs))
                signs.append(True)
        while stack:
            closes[stack.pop()] = len(signs)
            signs.append(False)
        assert Parentheses(np.array(signs)).closes().tolist() == [closes[i] for i in sorted(closes)]
