"""Centroid clusters, similarity groups and fill-in-the-middle examples against plain Python.

All vectors and texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from starlog.llm import jaccard_join
from starlog.llm.centroids import cluster_vectors
from starlog.llm.fill_in_middle import Marks, fill_in_middle, restored
from starlog.llm.jaccard_join import choose_matches, least_common, similar_groups
from starlog.llm.queries import clustered_vectors, middle_examples, similar_documents


def plain_clusters(rows, clusters, rounds):
    """(id, vector) rows to {id: (cluster, distance)} and the centroids, with unbounded integers."""
    points = [(k, [int(np.floor(1024 * float(x))) for x in v]) for k, v in rows]
    points.sort(key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centres = [v for _, v in points[:clusters]]

    def placed():
        out = []
        for k, v in points:
            far = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centres]
            out.append((k, v, far.index(min(far)), min(far)))
        return out

    for _ in range(rounds):
        at = placed()
        for c in range(len(centres)):
            own = [v for _, v, k, _ in at if k == c]
            if own:
                centres[c] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return {k: (c, far) for k, _, c, far in placed()}, centres


def test_clusters_equal_plain_rounds(spark):
    draw = random.Random(4)
    rows = [(k, [draw.choice([-1, 0, 0.5, 2]) + draw.random() / 50 for _ in range(3)], 7) for k in range(60)]
    odd = [(100, None, 1), (101, [1.0, 2.0], 1), (102, [1.0, None, 2.0], 1), (103, [1.0, float("nan"), 2.0], 1), (104, [float("inf"), 0.0, 0.0], 1), (105, [1e30, 0.0, 0.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster int")
    got = cluster_vectors(table, dimensions=3, clusters=5, rounds=4).collect()
    expected, centres = plain_clusters([r[:2] for r in rows], 5, 4)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got} == expected
    for r in got:
        assert r["inertia"] == sum(far for _, far in expected.values())
        assert r["cluster_inertia"] == sum(far for c, far in expected.values() if c == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centres[r["cluster"]])).encode()).hexdigest()


def test_clusters_of_few_equal_and_no_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    same = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [0.5, 0.5])], kind)
    got = cluster_vectors(same, dimensions=2).collect()
    assert [(r["cluster"], r["distance"]) for r in got] == [(0, 0)] * 3  # equal centroids: the first takes all
    assert cluster_vectors(spark.createDataFrame([], kind), dimensions=2).collect() == []


def test_stored_vectors_are_clustered_as_by_hand(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding").collect()
    got = clustered_vectors(spark, sf0001).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got} == plain_clusters([tuple(r) for r in rows], 8, 10)[0]


def plain_groups(texts, size, percent):
    """Per text: its set size and the smallest id reachable over links."""
    sets = []
    for _, text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        width = min(size, len(found))
        sets.append({tuple(found[k : k + width]) for k in range(len(found) - width + 1)} if found else set())
    least = [k for k, _ in texts]
    changed = True
    linked = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in linked:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return sorted((k, len(s), c) for (k, _), s, c in zip(texts, sets, least, strict=True))


def groups_of(spark, texts, size, percent):
    table = spark.createDataFrame([(k, t, 5, "x", 1) for k, t in texts], "doc_id long, text string, n_shingles int, run string, key int")
    return sorted(tuple(r) for r in similar_groups(table, words_per_shingle=size, percent=percent).collect())


@pytest.mark.parametrize(("size", "percent", "block", "family_runs"), [(5, 80, 2048, 1 << 20), (1, 50, 3, 1 << 20), (2, 65, 7, 200)])
def test_groups_equal_brute_force(spark, monkeypatch, size, percent, block, family_runs):
    # Small blocks deal frequent runs and large families over several tasks.
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    monkeypatch.setattr(jaccard_join, "FAMILY_RUNS", family_runs)
    draw = random.Random(size)
    common = [f"c{k}" for k in range(30)]
    texts = []
    for _ in range(14):
        base = [draw.choice(common) if draw.random() < 0.3 else f"w{draw.randrange(300)}" for _ in range(draw.randrange(3, 90))]
        for _ in range(draw.randrange(1, 12)):
            copy = [w if draw.random() > 0.03 else f"n{draw.randrange(50)}" for w in base]
            texts.append((len(texts), " ".join(copy) if draw.random() < 0.7 else " ".join(copy).upper()))
    texts += [(900, None), (901, ""), (902, " \n"), (903, "Ä b"), (904, "ä b"), (905, "A B"), (906, "a\tb"), (907, "ab " * 20_000), (907, "ab " * 20_000), (908, "ab " * 9)]
    assert groups_of(spark, texts, size, percent) == plain_groups(texts, size, percent)


def test_groups_without_ids_or_rows(spark):
    assert groups_of(spark, [], 5, 80) == []
    table = spark.createDataFrame([(None, "one two"), (None, "one two"), (None, "three"), (4, "one two")], "doc_id long, text string")
    got = similar_groups(table).collect()
    assert sorted((r[0] or 0, r[2] or 0) for r in got) == [(0, 0), (0, 4), (0, 4), (4, 4)]


def test_longer_prefixes_are_taken_only_where_they_pay():
    assert least_common(5, 80) == 4 and least_common(1, 80) == 1
    assert choose_matches(np.array([1.0] * 100), 80) > 1
    assert choose_matches(np.array([1.0] * 21 + [10_000.0] * 79), 80) == 1


def test_stored_documents_are_grouped_as_by_brute_force(spark, sf0001):
    texts = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in similar_documents(spark, sf0001).collect()) == plain_groups(texts, 5, 80)


def plain_example(doc_id, text, marks=("<P>", "<S>", "<M>"), percent=100):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, chance, order = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    first, last = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:first]), "".join(lines[first:last]), "".join(lines[last:])
    p, s, m = marks
    if not text or any(x in text for x in marks) or chance % 100 >= percent:
        return len(lines), "plain", text, None, None
    if order % 100 < 50:
        return len(lines), "spm", s + suffix + p + prefix + m + middle, len(prefix), len(middle)
    return len(lines), "psm", p + prefix + s + suffix + m + middle, len(prefix), len(middle)


LINES = ["", "\n", "a\n", "\r\n", "$1 \\2\n", "tab\tend", "😀 é\n", "\n\n\n", "<p> <S\n"]


@pytest.mark.parametrize(("marks", "percent"), [(("<P>", "<S>", "<M>"), 100), (("$1", "\\", "(M)"), 60)])
def test_examples_are_cut_and_read_back(spark, marks, percent):
    draw = random.Random(9)
    texts = [(k, "".join(draw.choice(LINES) for _ in range(draw.randrange(9)))) for k in range(300)]
    texts += [(400, None), (401, ""), (402, "a\n<M>\nb"), (None, "x\ny\nz\n"), (403, "no end"), (404, "word\n" * 300_000 + "end")]
    table = spark.createDataFrame([(k, t, "n", 3) for k, t in texts], "doc_id long, text string, form string, n int")
    made = fill_in_middle(table, percent=percent, marks=Marks(*marks))
    got = made.withColumn("back", restored(marks=Marks(*marks))).collect()
    assert len(got) == len(texts)
    texts = dict(texts)
    for r in got:
        text = texts[r["doc_id"]]
        assert (r["n"], r["form"], r["output"], r["prefix_chars"], r["middle_chars"]) == plain_example(r["doc_id"], text, marks, percent)
        assert r["back"] == (text or "")


def test_stored_documents_become_examples(spark, sf0001):
    texts = dict(tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())
    got = middle_examples(spark, sf0001).collect()
    assert len(got) == len(texts)
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    for r in got:
        n, form, output, prefix, middle = plain_example(r["doc_id"], texts[r["doc_id"]])
        assert tuple(r)[1:] == (n, form, prefix, middle, digest(output), digest(texts[r["doc_id"]]))
