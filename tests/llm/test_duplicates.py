"""Similar documents, repeated passages and benchmark leaks against brute force, on made-up words."""

import random
import re
from collections import Counter

import pytest

from meridian.llm import decontamination, repeats, similar

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    vocabulary = [f"w{n}" for n in range(400)]

    def text(size):
        return [pick.choice(vocabulary) for _ in range(size)]

    passage, out = text(45), []
    base = [text(pick.randint(30, 120)) for _ in range(12)]
    for n in range(160):
        words = list(pick.choice(base)) if n % 2 else text(pick.randint(1, 90))
        for _ in range(pick.randint(0, 3)):
            words[pick.randrange(len(words))] = pick.choice(vocabulary)
        if n % 5 == 0:
            words[len(words) // 2: len(words) // 2] = passage[: pick.choice([19, 20, 45])]
        out.append((n, " ".join(words)))
    odd = [None, "", " \n ", "one", "One", "one", "a b c d e", "A  b\tc d\ne", "x " * 300, "x " * 100, "\x85 \xa0 é"]
    return out + [(1000 + n, t) for n, t in enumerate(odd)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, spans string, n_words int").repartition(5)


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[n: n + 5]) for n in range(len(words) - 4)} or ({tuple(words)} if words else set())


def groups_of(rows):
    """Shingle sets and the smallest id that links reach, from all pairs."""
    sets, group = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return sets, group


def test_similar_documents(spark, rows, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_CHARS", 5000)
    monkeypatch.setattr(similar, "FREQUENT", 3)
    sets, group = groups_of(rows)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(frame(spark, rows)).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group) - 20
    assert similar.similar_documents(frame(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("cell_shingles", [None, 3000])
def test_many_near_copies_give_few_rows(spark, monkeypatch, cell_shingles):
    """Copies of one text with two or three changed words each lie on both sides of the threshold."""
    pick, written, save = random.Random(5), [], similar.saved
    text, rows = [f"w{n}" for n in range(200)], []
    for n in range(200):
        words = list(text)
        for at in pick.sample(range(5, 195), 2 + (n % 4 > 0)):
            words[at] = f"x{n}"
        rows.append((n, " ".join(words)))

    def saved(frame, path):
        frame = save(frame, path)
        written.append(frame.count())
        return frame

    monkeypatch.setattr(similar, "saved", saved)
    monkeypatch.setattr(similar, "BLOCK_CHARS", 50_000)
    if cell_shingles:
        monkeypatch.setattr(similar, "CELL_SHINGLES", cell_shingles)
    found = {r.doc_id: r.component_id for r in similar.similar_documents(frame(spark, rows)).collect()}
    assert found == groups_of(rows)[1]
    assert 1 < len(set(found.values())) < 150
    assert cell_shingles or max(written) <= 5 * len(rows)


@pytest.mark.parametrize("busy", [2, 5000])
def test_repeated_passages(spark, rows, busy, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_CHARS", 5000)
    monkeypatch.setattr(repeats, "COUNT_CHARS", 9000)
    monkeypatch.setattr(repeats, "BUSY", busy)
    seen, expected = set(), {}
    for i, text in sorted(rows):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for n in range(len(words) - 19):
            window = tuple(words[n: n + 20])
            if window in seen:
                gone[n: n + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    documents = frame(spark, rows)
    left = repeats.remove_spans(documents, repeats.repeated_spans(documents))
    assert {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in left.collect()} == expected
    assert left.columns == ["doc_id", "text", "spans", "n_words", "n_removed"]
    assert repeats.repeated_spans(documents.limit(0)).count() == 0


def test_row_given_twice_is_no_repeat_of_itself(spark):
    text, other = (" ".join(f"{letter}{n}" for n in range(30)) for letter in "ab")
    documents = spark.createDataFrame([(1, text), (1, text), (1, other), (2, f"new {text}"), (2, f"new {text}")], "doc_id long, text string")
    left = repeats.remove_spans(documents, repeats.repeated_spans(documents)).collect()
    assert sorted((r.doc_id, r.text, r.n_removed) for r in left) == [(1, text, 0), (1, text, 0), (1, other, 0), (2, "new ", 30), (2, "new ", 30)]


def test_automaton_finds_longest_matches():
    automaton = repeats.SuffixAutomaton()
    automaton.add(list("abcabd"))
    automaton.add(list("xbcz"))
    assert automaton.matches(list("cabdxbczab")) == [1, 2, 3, 4, 1, 2, 3, 4, 1, 2]


def test_benchmark_leaks(spark):
    pick = random.Random(9)
    items = [(n, " ".join(f"q{pick.randrange(300)}" for _ in range(size))) for n, size in enumerate((60, 25, 12, 5, 3))]
    items += [(7, items[0][1]), (8, None), (9, "")]
    edited = items[0][1].split()
    edited[30] = "changed"
    documents = [(1, "before " + items[0][1].upper().replace("Q", "q") + " after"), (2, " ".join(edited)), (3, items[1][1].replace(" ", "\n") + " z"),
                 (4, items[2][1][:20]), (5, "a " + items[3][1]), (6, None), (7, ""), (8, items[4][1]), (9, "nothing here at all to find")]
    found = decontamination.find_items(spark.createDataFrame(documents, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (1, 7), (2, 0), (2, 7), (3, 1), (5, 3), (8, 4)}
    assert [round(r.similarity, 3) for r in found if (r.doc_id, r.item_id) == (2, 0)] == [round(51 / 61, 3)]
    assert [(r.first_word, r.n_words) for r in found if (r.doc_id, r.item_id) == (1, 0)] == [(1, 60)]


def test_changed_items_are_found_beyond_the_radius(spark):
    pick = random.Random(4)
    items = [[f"q{pick.randrange(5000)}" for _ in range(60)] for _ in range(1500)]
    documents = [(n, " ".join(words[:54] + [f"z{pick.randrange(5000)}" for _ in range(6)])) for n, words in enumerate(items)]
    found = decontamination.find_items(spark.createDataFrame(documents, "doc_id long, text string"),
                                       spark.createDataFrame([(n, " ".join(w)) for n, w in enumerate(items)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(n, n) for n in range(1500)]


def test_index_keeps_everything_within_the_radius():
    pick = random.Random(2)
    for _ in range(200):
        one = pick.getrandbits(64)
        other = one
        for bit in pick.sample(range(64), decontamination.RADIUS):
            other ^= 1 << bit
        assert set(decontamination._blocks(one)) & set(decontamination._blocks(other))
    assert Counter(n for n, _ in decontamination._blocks(0)) == Counter(range(decontamination.RADIUS + 1))
