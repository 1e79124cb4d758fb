"""Likely foreign keys against a comparison of every pair of columns in plain Python."""

import random

from meridian.plans.keys import find_foreign_keys


def test_foreign_keys_match_all_pairs(spark):
    rng = random.Random(9)
    tables = {  # made-up tables; the names of columns tell nothing
        "sales": (["x", "y", "file_name"], [(rng.choice(["1", "2", "3", "4", "9", None, " "]), rng.choice(["a", "A ", "b"]), "f") for _ in range(60)]),
        "people": (["id", "x"], [(str(n), rng.choice(["a", "b", ""])) for n in range(1, 9)] + [("1", "a")]),
        "shops": (["k", "none"], [(k, None) for k in ("a", "A ", "b", "c", "1")])}
    frames = {name: spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)) for name, (columns, rows) in tables.items()}
    columns = {(name, c): [r[n] for r in rows if r[n] is not None and r[n].strip()]
               for name, (cs, rows) in tables.items() for n, c in enumerate(cs) if c != "file_name"}
    expected = set()
    for a, own in columns.items():
        for b, keys in columns.items():
            held = set(own) & set(keys)
            if a[0] != b[0] and own and keys and len(set(keys)) >= 0.8 * len(keys) and len(held) >= 0.8 * len(set(own)):
                expected.add((*a, *b, len(set(own)), len(held) / len(set(own)), sum(v not in held for v in own)))
    found = find_foreign_keys(frames)
    assert {tuple(r) for r in found.collect()} == expected
    assert {e[:4] for e in expected} == {("sales", "x", "people", "id"), ("sales", "y", "shops", "k"), ("people", "x", "shops", "k")}
    assert find_foreign_keys({name: frame.limit(0) for name, frame in frames.items()}).count() == 0
