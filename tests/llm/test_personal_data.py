"""Personal data in texts. All addresses and numbers here are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from meridian.llm import personal_data as pd

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain(text):
    """The patterns as they are written down, without care for speed."""
    found = []
    for kind, (name, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            twice = sum(int(d) if n % 2 == 0 else sum(divmod(2 * int(d), 10)) for n, d in enumerate(reversed(digits)))
            if {"email": True, "ip": name == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                    "card": 12 <= len(digits) <= 19 and twice % 10 == 0, "phone": 9 <= len(digits) <= 15}[name]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


@pytest.mark.parametrize("signs", ["a1.@", "01 -+(.", "a_%é1@.-\n", "12345.", "0123456789 -"])
def test_patterns_equal_their_plain_form(signs):
    draw = random.Random(signs)
    for _ in range(3000):
        text = "".join(draw.choices(signs, k=draw.randrange(60)))
        assert pd.well_formed(text) == plain(text), text


def spans(text, weights=None):
    return [(pd.KINDS[kind], text[start:end], base) for start, kind, end, base in pd.mentions(text, pd.PRIOR if weights is None else weights)]


def test_mentions_of_one_name_agree():
    assert spans("Call +1 (017) 555-7713. Later: 555-7713, or room 12.") == [("phone", "+1 (017) 555-7713", True), ("phone", "555-7713", False)]
    assert spans("Ann.Bee7 has the address ann.bee7@mail.example.com!") == [
        ("email", "Ann.Bee7", False), ("email", "ann.bee7@mail.example.com", True)]
    assert spans("97.51.17.173 is 97-51-17-173, not 97.51.17.17") == [
        ("ip", "97.51.17.173", True), ("ip", "97-51-17-173", False), ("ip", "97.51.17.17", True)]
    assert spans("Order 9807915762804491, again 9807915762804491; version 4.0") == []


def test_long_texts_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000, "a@" * 100_000, "+1 " * 100_000, "1.1." * 70_000, "ab " * 100_000 + "a1"):
        pd.mentions(text, pd.PRIOR)


def test_whole_column(spark):
    number = "+1 (017) 555-7713"
    texts = [f"a {number} b 555-7713", None, "", f"é😀 {number}", f"a {number} b 555-7713", "no signs"]
    frame = spark.createDataFrame([(n, t, "kept") for n, t in enumerate(texts)], "doc_id long, text string, redacted string").withColumnRenamed("doc_id", "the id")
    weights = pd.fit(frame)
    assert np.isfinite(weights).all() and weights[1] > 0
    rows = {r["the id"]: r for r in pd.find(frame, weights).collect()}
    assert [(s.kind, s.start, s.end, s.well_formed) for s in rows[0].personal_data] == [("phone", 2, 19, True), ("phone", 22, 30, False)]
    assert rows[0].redacted == rows[4].redacted == "a <phone> b <phone>"
    assert (rows[1].personal_data, rows[1].redacted, rows[2].redacted, rows[5].personal_data) == ([], None, "", [])
    assert [(s.start, s.end) for s in rows[3].personal_data] == [(3, 20)]
    assert pd.find(frame.limit(0), pd.fit(frame.limit(0))).count() == 0


def test_learnt_weights_recover_hidden_mentions(spark):
    """On made-up documents, repeated addresses are found from one well-formed mention, and other numbers are left alone."""
    draw, rows, hidden = random.Random(3), [], 0
    for n in range(400):
        name, other = f"user{draw.randrange(10 ** 6):06}", f"part{draw.randrange(10 ** 6):06}"
        rows.append((n, f"{name}@mail.example.com wrote {other} and {name}@mail.example.com {draw.randrange(10 ** 9)} {other}"))
    weights = pd.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    for _, text in rows[:50]:
        name = text.partition("@")[0]
        found = spans(f"{text} then {name}", weights)
        assert found[-1] == ("email", name, False) and len(found) == 3
        hidden += 1
    assert hidden == 50


def test_query_lists_every_mention(spark, tmp_path):
    texts = ["card 4929348385346305 of a1@b.example.com", "from 10.0.0.1", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in pd.personal_data(spark, str(tmp_path)).collect()}
    expected = [",".join(f"{pd.KINDS[k]}:{s}:{e}" for s, k, e in plain(t or "")) for t in texts]
    assert [rows[n].spans for n in range(3)] == expected and "email" in expected[0]
    assert [rows[n].base_sha256 for n in range(3)] == [hashlib.sha256(x.encode()).hexdigest() for x in expected]
    assert (rows[0].n_email, rows[1].n_ip, rows[2].n_ip) == (1, 1, 0)
