"""Names one letter apart against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

from tillroll.operators.names import MIN_LETTERS, one_letter_apart, plain_name
from tillroll.plans import shoppers


def apart(one: str, other: str) -> bool:
    """Whether one letter changed, missing or added turns one name into the other."""
    if len(one) > len(other):
        one, other = other, one
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    return any(one == other[:i] + other[i + 1:] for i in range(len(other)))


def test_pairs_equal_all_comparisons(spark):
    draw, names = random.Random(4), {"ab", "abc", "a" * 900, "a" * 901, "b" + "a" * 900}
    for _ in range(60):
        name = "".join(draw.choices("ab ", k=draw.randint(6, 14)))
        names.add(name)
        for _ in range(4):
            at = draw.randrange(len(name) + 1)
            names.add(name[:at] + draw.choice(["", "a", "c"]) + name[at + draw.randint(0, 1):])
    nodes = dict(enumerate(sorted(names)))
    found = [frozenset(row) for row in one_letter_apart(spark.createDataFrame(list(nodes.items()), "node long, name string")).collect()]
    wanted = {frozenset((a, b)) for a, b in combinations(nodes, 2) if min(len(nodes[a]), len(nodes[b])) >= MIN_LETTERS and apart(nodes[a], nodes[b])}
    assert len(found) == len(set(found)) and set(found) == wanted and len(wanted) > 100


def test_spelling_that_does_not_count(spark):
    rows = [("  JÖRG\u00a0 Muñoz ",), ("\t",), (None,)]
    table = spark.createDataFrame(rows, "name string")
    assert [row[0] for row in table.select(plain_name("name")).collect()] == ["jorg munoz", None, None]


def test_shoppers_with_several_ids(spark):
    # made-up registrations
    rows = [("c", "Anna Schmidt"), ("a", "ANNA  Schmidt "), ("b", "Anna Schmitt"), ("b", "Anna Schmitt"), ("d", "Änna Schmidt"), ("e", "Otto Meier"), ("f", None)]
    table = spark.createDataFrame([(i, None, None, name, None) for i, name in rows],
                                  "id string, country string, gender string, name string, registration_date timestamp")
    found = {row["id"]: (row["same_name"], row["near_name"], row["first_id"]) for row in shoppers.similar_registrations(table).collect()}
    assert found == {"a": (2, 1, "a"), "c": (2, 1, "a"), "d": (2, 1, "a"), "b": (0, 3, "a")}
    assert shoppers.similar_registrations(table.where("false")).count() == 0
