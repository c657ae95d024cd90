"""Repair of conversations, hard negatives and near copies against brute force, odd rows included."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from missive.llm import chosen_paths, conversations, hard_negatives, similar_texts
from pyspark.sql import functions as F

NAMES = {"u": "user", "a": "assistant"}
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest_repair(rows):
    """Search all edits in order of cost, then of their signs; rows are (role, text)."""
    seen, faults = set(), []
    for role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, lines = heapq.heappop(heap)
        if i == len(rows) and state in ("", "a"):
            return Counter(faults), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        if (i, state) in done:
            continue
        done.add((i, state))
        for new in set(FOLLOWS[state]) & {"u", "a"}:
            heapq.heappush(heap, (cost + 2, audit + "I", i, new, (*lines, NAMES[new] + ":")))
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, state, lines))
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                if role and role[0] in FOLLOWS[state]:
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role[0], (*lines, f"{role}:{text}")))
                for new in set(FOLLOWS[state]) & {"u", "a"}:
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", i + 1, new, (*lines, f"{NAMES[new]}:{text}")))


def test_repairs_are_the_cheapest(spark):
    # Made-up turns; the last conversation is longer than several blocks.
    rng = random.Random(5)
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Yes.", "No!", "cut off", "", " \n", "Why?", "é."]
    rows = [(conv, turn, rng.choice(roles), rng.choice(texts) + (f" {turn}." if rng.random() < 0.7 else ""))
            for conv, n in [*((i, rng.randrange(1, 9)) for i in range(60)), (99, 400)] for turn in range(n)]
    rows += [(None, None, None, None), (None, 2, "user", "Hello."), (7, None, "user", "First?")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("mine"))
    plan = conversations.plan_repairs(turns)
    found = {r.conv_id: r for r in conversations.repair_report(plan).collect()}
    by_conv = defaultdict(list)
    for conv, turn, role, text in rows:
        by_conv[conv].append((turn is not None, turn or 0, role or "", text or ""))
    assert set(found) == set(by_conv)
    for conv, own in by_conv.items():
        faults, cost, audit, digest = cheapest_repair([r[2:] for r in sorted(own)])
        got = found[conv]
        assert (got.cost, got.audit, got.repaired_sha256) == (cost, audit, digest), conv
        assert all(getattr(got, name) == faults[name] for name in ("blank", "duplicate", "truncated"))
    repaired = conversations.repaired_turns(plan).where("conv_id = 99").orderBy("place", "step").collect()
    assert hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in repaired).encode()).hexdigest() == found[99].repaired_sha256


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(conversations.plan_repairs(empty)).collect() == []


def all_negatives(rows, is_anchor):
    rows = [r for r in rows if None not in r and r[2] and all(x is not None and np.isfinite(x) for x in r[2])]
    ids, labels = (np.array([r[i] for r in rows]) for i in (0, 1))
    whole = np.floor(256 * np.array([r[2] for r in rows])).astype(np.int64)
    out = []
    for i in np.flatnonzero(is_anchor(ids)):
        score = whole @ whole[i]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            fits = [j for j in order if labels[j] != labels[i] and 80 * score[p] <= 100 * score[j] <= 100 * score[p]]
            out += [(ids[i], ids[p], rank, ids[j], score[p], score[j]) for rank, j in enumerate(fits[:5], 1)]
    return sorted(out)


def test_hard_negatives_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 6))
    rows = [(i, int(rng.integers(3)), (centres[i % 8] + rng.normal(size=6) * 0.05).round(2).tolist()) for i in range(400)]
    rows += [(500 + i, i % 3, [0.5] * 6) for i in range(60)]  # ties
    odd = [(600, None, [1.0] * 6), (601, 1, None), (602, 1, [1.0, None] + [0.0] * 4), (603, 2, [float("nan")] * 6), (604, 2, [float("inf")] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("key", F.lit(1))
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, found)) == all_negatives(rows, lambda ids: ids % 20 == 0)
    assert hard_negatives.hard_negatives(vectors.where("false"), F.lit(True)).collect() == []


def test_score_bounds_hold_and_tell_zones_apart():
    rng = np.random.default_rng(1)
    zones = [rng.integers(-5, 6, (20, 4)) + centre for centre in ([90, 0, 0, 0], [-90, 0, 0, 0])]
    anchors = rng.integers(-50, 50, (30, 4)).astype(float)
    least, most = hard_negatives.score_bounds(anchors, np.array([z.min(axis=0) for z in zones]), np.array([z.max(axis=0) for z in zones]))
    for i, zone in enumerate(zones):
        scores = anchors @ zone.T
        assert (least[:, i] <= scores.min(axis=1)).all() and (scores.max(axis=1) <= most[:, i]).all()
    clear = np.abs(anchors[:, 0]) > 30
    assert ((least[clear, 0] > most[clear, 1]) | (least[clear, 1] > most[clear, 0])).all()


def linked_texts(docs, shingle, percent):
    sets = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[i:i + shingle]) for i in range(max(len(words) - shingle + 1, 1))} if words else set())
    group = list(range(len(docs)))
    for i, one in enumerate(sets):
        for j, two in enumerate(sets[:i]):
            if one and 100 * len(one & two) >= percent * len(one | two):
                group = [group[j] if g == group[i] else g for g in group]
    return sorted((doc, len(own), min(d for (d, _), g in zip(docs, group) if g == group[i]))
                  for i, ((doc, _), own) in enumerate(zip(docs, sets)))


@pytest.mark.parametrize("join, shingle, percent", [(similar_texts.similar_texts, 5, 75), (chosen_paths.near_copies, 3, 85)])
@pytest.mark.parametrize("branching", [False, True])
def test_near_copies_are_connected(spark, monkeypatch, join, shingle, percent, branching):
    if branching:  # so that even small nodes branch on
        monkeypatch.setattr(chosen_paths, "BLOCK", 3)
    rng = random.Random(2)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(60)]
        for _ in range(rng.randrange(1, 9)):
            texts.append(" ".join(w if rng.random() > 0.02 else "changed" for w in words))
    docs = [(i + 10, text) for i, text in enumerate(texts)]
    docs += [(1, None), (2, ""), (3, "Two words"), (4, "two WORDS"), (5, "one"), (6, "long " * 50_000)]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("node", F.lit(0)).withColumn("tile", F.lit(0))
    assert sorted(tuple(r)[:3] for r in join(table).collect()) == linked_texts(docs, shingle, percent)
    assert join(table.where("false")).collect() == []


def test_texts_that_share_a_doc_id_are_all_compared(spark):
    one, two = (" ".join(f"{name}{i}" for i in range(40)) for name in "xy")
    docs = spark.createDataFrame([(5, one), (5, two), (7, one + " more"), (8, two + " more")], "doc_id long, text string")
    assert {tuple(r)[::2] for r in similar_texts.similar_texts(docs).collect()} == {(5, 5), (7, 5), (8, 5)}
