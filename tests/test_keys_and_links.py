"""Key search, root causes of missing rows and names under a collation, each against a plain version."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from copyaudit.operators import keys
from copyaudit.operators.keys import minimal_keys
from copyaudit.operators.root_causes import Linked, root_causes
from copyaudit.plans import stock, stock_reference as ref, stores
from tests.oracle import diff, duck, rows_of_duck, rows_of_spark


def test_keys_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(keys, "FIRST_LOOK", 5)
    draw, names = random.Random(6), list("abcde")
    for _ in range(3):
        sides = [[tuple(draw.choice([None, *range(n)]) for n in (2, 3, 4, 6, 9)) for _ in range(14)] for _ in range(2)]
        unique = [{some for k in range(1, 6) for some in combinations(range(5), k)
                   if len({tuple(r[i] for i in some) for r in rows}) == len(set(rows))} for rows in sides]
        both = unique[0] & unique[1]
        expected = {tuple(names[i] for i in some) for some in both if not any(set(o) < set(some) for o in both)}
        frames = [spark.createDataFrame(rows + rows[:3], ", ".join(f"{c} int" for c in names)) for rows in sides]
        assert set(minimal_keys(frames, names)) == expected


def test_stock_keys(spark, sf0001):
    found = {tuple(r) for r in stock.stock_key_search(spark, sf0001).collect()}
    assert any(set(k.split(",")) <= {"storeid", "ean", "snap_date"} for k, _ in found)


def test_root_causes_equal_a_walk_from_row_to_row(spark):
    draw = random.Random(9)
    tables = {"a": Linked("k"), "b": Linked("k", {"x": "a"}), "c": Linked("k", {"x": "a", "y": "b"}),
              "d": Linked(None, {"x": "c", "y": "b", "z": "a"})}
    rows = {name: [(i // (2 if t.key is None else 1), *[draw.choice([None, *range(12)]) for _ in t.refers]) for i in draw.sample(range(12), 8)]
            for name, t in tables.items()}
    expected: Counter = Counter()

    def roots(name: str, row: tuple) -> set:
        up = [roots(target, r) for target, to in zip(tables[name].refers.values(), row[1:]) for r in rows[target] if r[0] == to]
        return set().union(*up) if up else {(name, row[0] if tables[name].key else None)}

    for name in tables:
        for row in rows[name]:
            expected.update((*root, name) for root in roots(name, row))
    frames = {name: spark.createDataFrame(rows[name], "k long" + "".join(f", {c} int" for c in t.refers)) for name, t in tables.items()}
    found = root_causes(frames, tables).collect()
    assert {tuple(r)[:3]: r.missing_rows for r in found} == dict(expected) and len(found) == len(expected)


def test_store_names(spark, sf0001):
    assert diff(rows_of_spark(stores.store_name_match(spark, sf0001)), rows_of_duck(duck(sf0001), ref.STORE_NAME_MATCH)) is None
