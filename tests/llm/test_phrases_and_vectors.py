"""Phrase mining, hard negatives and near duplicate vectors against plain versions."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm import negatives, phrases, vectors


def plain_collocations(rows, min_count, top=2_000):
    found, words_of = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        words_of[lang] += 0
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            words_of[lang] += len(words)
            for size in range(1, 5):
                found[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in found.items():
        frequent = {phrase: n for phrase, n in counts.items() if n >= min_count and len(phrase) > 1}
        covered = {phrase[i:i + size] for phrase, n in frequent.items() for size in range(2, len(phrase)) for i in range(len(phrase) - size + 1)
                   if 100 * n >= 80 * frequent[phrase[i:i + size]]}
        scored = []
        for phrase in frequent.keys() - covered:
            n = frequent[phrase]
            score, _, left, right = min((2_000_000 * n // (counts[phrase[:k]] + counts[phrase[k:]]), k, counts[phrase[:k]], counts[phrase[k:]])
                                        for k in range(1, len(phrase)))
            scored.append((-score, -n, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -n, left, right, words_of[lang], -score)
                for rank, (score, n, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_words", [7, 1_000, 1_000_000])
def test_phrases_equal_a_plain_count(spark, shard_words):
    draw = np.random.default_rng(3)
    rows = [(" ".join(draw.choice(["On", "the", "other", "hand", "x y", "é", "a,", "b.\n", "\tc"], 60, p=[.2, .2, .2, .1, .1, .05, .05, .05, .05])),
             lang) for lang in ("en", "de", None) for _ in range(8)]
    rows += [(None, "en"), ("", "fr"), (" \t", None), ("the other hand " * 300, "und"), (rows[0])]
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as n", "2 as size", "3 as phrase").repartition(3)
    got = phrases.collocations(docs, min_count=5, top=40, shard_words=shard_words)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 5, 40)
    assert phrases.collocations(docs.where("false")).count() == 0


def plain_negatives(rows, is_anchor, positives, negatives_):
    usable = [(i, label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows
              if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)]
    out = []
    for anchor, label, vector in usable:
        if not is_anchor(anchor):
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, other)), i, own) for i, own, other in usable if i != anchor)
        for score, positive, _ in [row for row in ranked if row[2] == label][:positives]:
            fits = [row for row in ranked if row[2] != label and 50 * -score <= -100 * row[0] <= 95 * -score]
            out += [(anchor, positive, rank, i, -score, -other) for rank, (other, i, _) in enumerate(fits[:negatives_], 1)]
    return sorted(out)


def test_hard_negatives_equal_a_plain_search(spark):
    draw = np.random.default_rng(5)
    # few different directions, so that many scores tie
    rows = [(i, int(draw.integers(3)), [float(x) for x in np.round(draw.normal(size=4) * 2) / 4]) for i in range(400)]
    rows += [(400, None, [1.0] * 4), (405, 1, None), (410, 1, [1.0, None, 0.0, 0.0]), (415, 1, [float("nan")] * 4), (420, 1, [float("inf")] * 4),
             (None, 1, [1.0] * 4), (425, 1, [0.0] * 4), (430, 2, [3e4, -2e5, 1e5, 7.0]), (431, 1, [1e5, 0.0, 1e5, 7.0])]
    table = spark.createDataFrame(rows, "id long, label int, vector array<double>").selectExpr("*", "1 as cell", "2 as score").repartition(5)
    got = negatives.hard_negatives(table, table["id"] % 5 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, lambda i: i % 5 == 0, 5, 3)
    assert sorted(map(tuple, negatives.hard_negatives(table.union(table), table["id"] % 5 == 0).collect())) == sorted(map(tuple, got.collect()))
    assert negatives.hard_negatives(table.where("false"), table["id"] % 5 == 0).count() == 0


def test_anchor_and_row_blocks_do_not_change_the_negatives(spark, monkeypatch):
    draw = np.random.default_rng(6)
    rows = [(i, int(draw.integers(3)), [float(x) for x in draw.normal(size=8)]) for i in range(300)]
    table = spark.createDataFrame(rows, "id long, label int, vector array<double>")
    monkeypatch.setattr(negatives, "ANCHORS", 20)
    monkeypatch.setattr(negatives, "SCORES", 100)
    assert sorted(map(tuple, negatives.hard_negatives(table, table["id"] % 3 == 0).collect())) == plain_negatives(rows, lambda i: i % 3 == 0, 5, 3)


def plain_links(rows, threshold):
    """Per id: number of links and smallest reachable id."""
    near = {i: set() for i, *_ in rows}
    usable = [(i, vector, label) for i, vector, label in rows
              if None not in (vector, label) and all(x is not None and math.isfinite(x) for x in vector) and any(vector)]
    for i, a, label in usable:
        for j, b, other in usable:
            if i != j and label == other and len(a) == len(b) and np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)) >= threshold:
                near[i].add(j)
    out = {}
    for i in near:
        reached, queue = {i}, [i]
        while queue:
            new = near[queue.pop()] - reached
            reached |= new
            queue += new
        out[i] = len(near[i]), min(reached)
    return out


@pytest.mark.parametrize("block", [16, 2_048])
def test_vector_links_equal_all_cosines(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    draw = np.random.default_rng(8)
    groups = [(center + draw.normal(size=(size, 16)) * .002, label) for label, size in enumerate((1, 2, 90, 5, 1)) for center in draw.normal(size=(3, 16))]
    rows = [(vector.tolist(), label % 3) for members, label in groups for vector in members]
    rows += [rows[0]] * 40 + [([2 * x for x in rows[0][0]], 0), (rows[0][0], 1), (rows[0][0], None), (None, 1), ([0.0] * 16, 1), ([0.0] * 16, 1),
                              ([float("nan")] * 16, 1), ([None] * 16, 1), ([1.0] * 3, 1), ([1.0] * 3, 1), ([], 1)]
    rows = [(int(i), *row) for i, row in zip(draw.permutation(len(rows)), rows)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as key", "2 as node").repartition(4)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_vectors(table).collect()}
    assert got == {i: (n, lowest, i == lowest) for i, (n, lowest) in plain_links(rows, 0.98).items()}
    again = vectors.near_vectors(table.union(table).union(spark.createDataFrame([(None, [1.0], 1, 1, 2)], table.schema))).collect()
    assert Counter(tuple(r) for r in again) == Counter({(i, *found): 2 for i, found in got.items()} | {(None, 0, None, True): 1})
    assert vectors.near_vectors(table.where("false")).count() == 0


def test_vectors_at_the_threshold_are_mostly_found(spark):
    """Pairs exactly 0.98 alike are the hardest; at least 0.97 of them must be found."""
    draw = np.random.default_rng(9)
    rows = []
    for pair in range(600):
        a, b = np.linalg.qr(draw.normal(size=(32, 2)))[0].T
        rows += [(2 * pair, a.tolist(), 1), (2 * pair + 1, (.9801 * a + math.sqrt(1 - .9801 ** 2) * b).tolist(), 1)]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).where("n_links > 0").count()
    assert found >= 0.97 * len(rows)
