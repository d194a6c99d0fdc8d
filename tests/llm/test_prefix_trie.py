import random
from collections import Counter, defaultdict
from hashlib import sha256

from strata.llm.prefix_trie import trie_with_ends
from strata.llm.running import totals_before

RANDOM = random.Random(4)


def brute_force(conversations):
    """All nodes of the trie of ``{conv_id: [(role, text), ...]}``, by going through every beginning."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, passing in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(passing) - 1) * len(node[-1][1]) if node else 0
    rows = []
    for node, passing in members.items():
        ends = sorted(c for c in passing if len(conversations[c]) == len(node))
        digest = sha256(",".join(map(str, ends)).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        rows.append((len(node), min(passing), parent, len(passing), children[node], leaves[node], saved[node], digest))
    return sorted(rows, key=str)


def test_trie_of_conversations_of_all_lengths(spark):
    # Made-up turns of few kinds, so that beginnings are shared at every depth; some conversations fill several blocks.
    kinds = [("user", "hi"), ("user", "ok"), ("", ""), ("assistant", "é🙂"), ("a", "b:c"), ("a:b", "c")]
    conversations = {i: RANDOM.choices(kinds[:2], k=RANDOM.choice([1, 2, 7, 8, 9, 16, 17])) for i in range(150)}
    conversations |= {200 + i: RANDOM.choices(kinds, k=3) for i in range(60)}
    conversations |= {300 + i: [kinds[0]] * n for i, n in enumerate((8, 16, 40, 41, 41))} | {-5: [], 999: []}
    rows = [(c, turn * 3, role or None, text or None, 1) for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "belongs nowhere", 1))
    turns = spark.createDataFrame(RANDOM.sample(rows, len(rows)), "conv_id long, turn long, role string, text string, depth int")
    got = trie_with_ends(turns, spark.createDataFrame([(-5,), (999,), (3,), (None,)], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(conversations)
    assert trie_with_ends(turns.limit(0)).count() == 0


def test_turns_without_a_number_come_first_and_equal_numbers_in_any_fixed_order(spark):
    rows = [(1, 0, "u", "b"), (1, None, "u", "a"), (2, None, "u", "a"), (2, 0, "u", "b"), (3, 5, "u", "x"), (3, 5, "u", "y"), (4, 5, "u", "y"), (4, 5, "u", "x")]
    nodes = trie_with_ends(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((n.depth, n.conv_id, n.n_convs) for n in nodes) == [(0, 1, 4), (1, 1, 2), (1, 3, 2), (2, 1, 2), (2, 3, 2)]


def test_running_totals_of_a_group_in_many_tasks(spark):
    rows = [(group, place, RANDOM.randrange(100)) for group, n in ((1, 3000), (2, 1), (3, 40)) for place in range(n)]
    got = totals_before(spark.createDataFrame(rows, "g long, o long, v long").repartition(7), "g", "o", {"before": "v"}).collect()
    sums, want = Counter(), {}
    for group, place, value in rows:
        want[group, place] = sums[group]
        sums[group] += value
    assert {(r.g, r.o): r.before for r in got} == want
