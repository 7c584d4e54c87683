"""Shingle join, whitening and conversation repair against brute force, on small rows.

All texts, vectors and chat turns here are made up for the tests.
"""

import math
import random
import re

import numpy as np
import pytest

from tallystream.llm import near_dedup, turns, whitening


def edited(pick, words, vocabulary, rate):
    return [pick.choice(vocabulary) if pick.random() < rate else w for w in words]


def joined_by_brute_force(rows):
    sets = []
    for _, text in rows:
        words = [w for w in re.split("[\t-\r ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets.append({tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= 90 * (len(a) + len(sets[j]) - common):
                root[find(i)] = find(j)
    least = {}
    for i, (id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), id), id)
    return sorted((id, len(sets[i]), least[find(i)]) for i, (id, _) in enumerate(rows))


def test_near_copies_found_of_all(spark):
    # Every pair whose edit similarity is 0.8 or more counts, also amid a passage that unrelated texts share.
    pick = random.Random(19)
    vocabulary = ["".join(pick.choices("abcdefgh", k=6)) for _ in range(20_000)]
    for shared, rate in ((0, 0.17), (150, 0.15)):
        passage = pick.choices(vocabulary, k=shared)
        texts = [passage + pick.choices(vocabulary, k=200 - shared) for _ in range(300)]
        copies = [edited(pick, t, vocabulary, rate) for t in texts[:100]]
        similar = [i for i in range(100) if near_dedup.similar(np.array(texts[i]), np.array(copies[i]))]
        docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts + copies)], "doc_id long, text string")
        got = {r.doc_id: r.group_id for r in near_dedup.group_near_copies(docs).collect()}
        assert len(similar) > 50
        assert sum(got[300 + i] == got[i] for i in similar) >= 0.9 * len(similar)
        assert all(got[i] == i for i in range(300))


def test_bit_planes_give_exact_products():
    pick = np.random.default_rng(5)
    for rows, width, most in ((1, 1, 1), (63, 3, 5), (200, 4, 2**40)):
        x = pick.integers(-most, most, (rows, width))
        exact = x.astype(object)
        assert (whitening.scatter(x) == exact.T @ exact).all()


def test_whitening(spark):
    pick = np.random.default_rng(7)
    mixed = pick.normal(size=(400, 5)) @ pick.normal(size=(5, 5))
    vectors = [row.tolist() for row in mixed] + [mixed[0].tolist()] * 200
    odd = [None, [], [1.0] * 4 + [None], [math.nan] * 5, [math.inf] + [0.0] * 4, [1.0, 2.0], [1e30] * 5]
    rows = [(i, v, 1, 2.0) for i, v in enumerate(vectors + odd)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int, whitened double")
    got = whitening.whiten(docs, components=3).collect()
    x = np.floor(np.array(vectors) * 64) + 1_000_000
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 3 * len(vectors) and {r.vec_id for r in got} == set(range(len(vectors)))
    white = np.zeros((len(vectors), 3))
    for r in got:
        white[r.vec_id, r.component - 1] = r.whitened
        assert r.n == len(fit) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.deviation == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], fit.sum(axis=0), strict=True))
    want = (x - fit.mean(axis=0)) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-8)


def test_whitening_without_differences(spark):
    kind = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], kind)).collect() == []
    assert whitening.whiten(spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], kind)).collect() == []


def best_by_trying_all(rows):
    """(cost, audit, roles) of the cheapest edits, the least audit first, for a few rows (initial, banned, truncated)."""
    found = []

    def walk(i, cost, audit, roles):
        if cost > 4 * len(rows) + 6:
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit, roles))
        for new in "ua":
            if re.fullmatch("s?(ua)*u?", roles + new):
                walk(i, cost + 3, audit + "I", roles + new)
                if i < len(rows) and not rows[i][1]:
                    walk(i + 1, cost + 3 + 3 * rows[i][2], audit + "R", roles + new)
        if i < len(rows):
            walk(i + 1, cost + 4, audit + "D", roles)
            if not rows[i][1] and re.fullmatch("s?(ua)*u?", roles + rows[i][0]):
                walk(i + 1, cost + 3 * rows[i][2], audit + "K", roles + rows[i][0])

    walk(0, 0, "", "")
    return min(found)


def test_cheapest_edits():
    pick = random.Random(4)
    talks = [[(pick.choice("uuaasx"), pick.random() < 0.2, pick.random() < 0.3) for _ in range(pick.randrange(1, 5))] for _ in range(150)]
    rows = [r for talk in talks for r in talk]
    starts = np.cumsum([0, *map(len, talks)])[:-1]
    got = turns.cheapest_edits(np.array([ord(r[0]) for r in rows]), *(np.array([r[i] for r in rows]) for i in (1, 2)), starts)
    for i, talk in enumerate(talks):
        edits = slice(got.edges[i], got.edges[i + 1])
        cost, audit, _ = best_by_trying_all(talk)
        assert (got.costs[i], got.edits[edits].tobytes().decode()) == (cost, audit), talk


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Rules."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 4, "user", "One."), (2, 4, "user", "One."), (2, 7, "assistant", "cut off"), (2, None, "assistant", " "),
        (3, None, "tool", None), (None, 1, None, "No id?"), (5, 0, "user", "x" * 300_000 + "."),
    ]
    talks = spark.createDataFrame([(*r, "c", 1) for r in rows], "conv_id long, turn long, role string, text string, audit string, cost int")
    got = {r.conv_id: r for r in turns.repair_conversations(talks).collect()}
    facts = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()}
    assert facts == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 1, 11, "DKDK"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, 4, "D"),
        5: (0, 0, 0, 0, 0, 3, "KI"),
    }
    assert [tuple(t) for t in got[2].repaired] == [("user", "One."), ("assistant", "cut off")]
    assert [t.role for t in got[5].repaired] == ["user", "assistant"]
    assert turns.repair_conversations(talks.limit(0)).collect() == []


def test_a_long_conversation(spark):
    rows = [(7, i, "ua"[i % 2] if i != 30_000 else "u", f"Turn {i}.") for i in range(60_000)] + [(8, 0, "user", "Hi.")]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in turns.repair_conversations(talks).collect()}
    assert (got[7].cost, got[7].audit, len(got[7].repaired)) == (0, "K" * 60_000, 60_000)
    assert got[8].audit == "KI"
