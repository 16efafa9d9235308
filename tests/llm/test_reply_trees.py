"""Reply trees against a plain walk from root to leaf."""

from __future__ import annotations

import random

from squall.llm.chat import chain_replies, conversation_digests, conversation_paths

SCHEMA = "tree long, message long, parent long, role string, text string, score double"


def plain_paths(rows):
    out = {}
    for tree in {r[0] for r in rows}:
        score = {r[1]: r[5] or 0.0 for r in rows if r[0] == tree}
        replies = {m: [r[1] for r in rows if r[0] == tree and r[2] == m] for m in score}
        ended, open_ = [], [[r[1]] for r in rows if r[0] == tree and r[2] not in score]
        while open_:
            path = open_.pop()
            open_ += [[*path, m] for m in replies[path[-1]]]
            if not replies[path[-1]]:
                ended.append((-sum(score[m] for m in path), path[-1], path))
        out |= {(tree, i): path for i, (_, _, path) in enumerate(sorted(ended), 1)}
    return out


def test_branching_trees_with_ties_and_circles(spark):
    rng = random.Random(2)
    rows = []
    for tree in range(6):
        for m in range(1, 40):  # scores are multiples of a half, so that many branches tie
            rows.append((tree, m * 10, rng.choice((None, 7)) if m == 1 or rng.random() < 0.05 else rng.randrange(max(1, m - 4), m) * 10, "user", "", rng.choice((0.5, 1.0, None))))
    circle = [(9, 1, 2, "user", "", 1.0), (9, 2, 1, "user", "", 1.0), (9, 3, 2, "user", "", 1.0), (9, 4, 4, "user", "", 1.0), (9, 5, None, "user", "", 1.0)]
    found = conversation_paths(spark.createDataFrame(rows + circle, SCHEMA))
    assert {(r["tree"], r["branch"]): r["path"] for r in found.collect()} == plain_paths(rows) | {(9, 1): [5]}
    best = conversation_paths(spark.createDataFrame(rows, SCHEMA), best=1)
    assert {r["branch"] for r in best.collect()} == {1} and best.count() == 6


def test_a_conversation_of_a_thousand_turns_takes_few_rounds(spark):
    # made-up turns; two have no conversation and two are equal
    turns = [(1, i, "user" if i % 2 else "assistant", str(i)) for i in range(1000)] + [(None, 1, "user", "lost")] * 2 + [(2, 1, "user", "twice")] * 2 + [(3, None, None, None)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").selectExpr("*", "1 tree", "2 message", "3 order")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("long conversation", "")
    rows = {r["conv_id"]: r for r in conversation_digests(table).collect()}
    jobs = len(tracker.getJobIdsForGroup("long conversation"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {c: r["n_turns"] for c, r in rows.items()} == {1: 1000, 2: 2, 3: 1}
    assert rows[1]["loss_chars"] == sum(len(str(i)) for i in range(0, 1000, 2)) and jobs < 150


def test_no_turns_give_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_paths(chain_replies(empty)).count() == conversation_digests(empty).count() == 0
