"""Personal data in documents: e-mail addresses, IP addresses, card and phone numbers, also where a mention lacks its usual form.

Patterns find the well-formed mentions. A skip-chain conditional random field then labels every token that holds a digit or an
at sign. Its edges join neighbouring tokens and, across any distance within a document, tokens that name the same thing: the
same user name or the same digits however they are punctuated. Loopy message passing makes their labels agree, so "555-7713" is
found if "+1 (017) 555-7713" stands elsewhere in the document. Well-formed mentions always stay.

The field's weights are learnt from the documents themselves. Of mentions that are repeated, every second one is shown to the
field without the pattern's verdict, and it learns to recover them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.graphs import small_batches
from meridian.sources import read_table

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,well_formed:boolean>>"
LEAST_KEY = 6
ROUNDS = 20
# bias, verdict of a pattern, and for neighbours and for tokens of one name: both of one kind, both of no kind
PRIOR = np.array([-3.0, 8.0, 1.0, 0.0, 7.0, 0.0])

_SIGNS = re.compile(r"[0-9@]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# the look-behind and the possessive repeats keep long runs of digits linear; they match what plain repeats match
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_CORE = re.compile(r"[A-Za-z0-9+(@](?:.*[A-Za-z0-9)])?", re.DOTALL)
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each at sign outwards, so that long words without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                done = domain.end()
                yield start, done
        at = text.find("@", max(done, at + 1))


def well_formed(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every mention that a pattern finds, in that order."""
    if not _SIGNS.search(text):
        return []
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", m.group())
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


class Field:
    """Tokens of several documents as one graph: verdicts of the patterns (0: none) and edges of two sorts."""

    def __init__(self) -> None:
        self.spans: list[tuple[int, int]] = []
        self.mention: list[int] = []
        self.verdict: list[int] = []
        self.edges: tuple[list[tuple[int, int]], ...] = ([], [])
        self._mentions = 0

    def add(self, text: str, mentions: list[tuple[int, int, int]]) -> range:
        first, latest, at = len(self.spans), {}, 0
        for token in _TOKEN.finditer(text):
            core = _CORE.search(text, token.start(), token.end())
            if not core:
                continue
            number, (start, end) = len(self.spans), core.span()
            while at < len(mentions) and mentions[at][2] <= start:
                at += 1
            inside = at < len(mentions) and mentions[at][0] < end
            self.spans.append((start, end))
            self.mention.append(self._mentions + at if inside else -1)
            self.verdict.append(mentions[at][1] + 1 if inside else 0)
            if number > first and self.spans[-2][1] + 1 == start:
                self.edges[0].append((number - 1, number))
            name = self._name(core.group())
            if name:
                if name in latest:
                    self.edges[1].append((latest[name], number))
                latest[name] = number
        self._mentions += len(mentions)
        return range(first, len(self.spans))

    @staticmethod
    def _name(token: str) -> str:
        """What a token names: the user name of an address, or the digits of a number; short ones name nothing."""
        if any(map(str.isalpha, token)):
            name = token.partition("@")[0].casefold()
        else:
            name = _NOT_DIGIT.sub("", token)
        return name if len(name) >= LEAST_KEY else ""

    def examples(self) -> Counter:
        """Counts of (verdict shown, neighbours' kinds, same-named tokens' kinds, true kind), to learn the weights from.

        Tokens that no pattern finds but that share a name with a mention are left out, as their kind isn't known.
        """
        near: list[list[list[int]]] = [[[], []] for _ in self.spans]
        for sort, edges in enumerate(self.edges):
            for a, b in edges:
                near[a][sort].append(self.verdict[b])
                near[b][sort].append(self.verdict[a])
        repeated = {m for m, kind, (_, same) in zip(self.mention, self.verdict, near) if m >= 0 and kind in same}
        return Counter((0 if mention in repeated and mention % 2 else kind, tuple(sorted(beside)), tuple(sorted(same)), kind)
                       for mention, kind, (beside, same) in zip(self.mention, self.verdict, near) if kind or not any(same))

    def kinds(self, weights: np.ndarray) -> np.ndarray:
        """The likeliest kind of each token (0: none) after ROUNDS of loopy sum-product message passing."""
        labels = len(KINDS) + 1
        own = np.zeros((len(self.spans), labels))
        own[:, 1:] = weights[0]
        verdict = np.array(self.verdict, np.int64)
        own[verdict > 0, verdict[verdict > 0]] += weights[1]
        pairs = [np.array(e, np.int64).reshape(-1, 2) for e in self.edges]
        one_way, sort = np.concatenate(pairs), np.repeat([0, 1], [len(p) for p in pairs])
        if not len(one_way):
            return own.argmax(1)
        source, target = np.concatenate([one_way, one_way[:, ::-1]]).T
        match = np.stack([np.diag([weights[3 + 2 * s]] + [weights[2 + 2 * s]] * len(KINDS)) for s in (0, 1)])[np.tile(sort, 2)]
        back = np.roll(np.arange(len(source)), len(one_way))
        messages = np.zeros((len(source), labels))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + match, axis=1)
            messages = (messages + sent - sent.max(1, keepdims=True)) / 2
        belief = own.copy()
        np.add.at(belief, target, messages)
        return belief.argmax(1)


def fit(documents: DataFrame) -> np.ndarray:
    """Weights from the examples of all documents: their counts are summed by Spark, and only distinct ones reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                field = Field()
                field.add(text, well_formed(text))
                counts.update(field.examples())
        rows = [(verdict, list(beside), list(same), kind, n) for (verdict, beside, same, kind), n in counts.items()]
        kinds = [pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32(), pa.int64()]
        names = ["verdict", "beside", "same", "kind", "n"]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names)

    with small_batches(documents.sparkSession):
        found = (documents.filter(F.col("text").rlike("[0-9@]")).select("text")
                 .mapInArrow(count, "verdict int, beside array<int>, same array<int>, kind int, n long")
                 .groupBy("verdict", "beside", "same", "kind").agg(F.sum("n").alias("n")).collect())
    return _weights(found)


def _weights(examples: list) -> np.ndarray:
    """The most likely weights given each token's surroundings, by Newton's method, drawn towards PRIOR."""
    labels = len(KINDS) + 1
    weights = PRIOR.copy()
    if not examples:
        return weights
    size = np.array([e.n for e in examples], float)
    truth = np.array([e.kind for e in examples])
    traits = np.zeros((len(examples), labels, len(PRIOR)))
    traits[:, 1:, 0] = 1
    for row, e in zip(traits, examples):
        if e.verdict:
            row[e.verdict, 1] = 1
        for at, kinds in ((2, e.beside), (4, e.same)):
            for kind in kinds:
                row[kind, at if kind else at + 1] += 1
    for _ in range(25):
        score = traits @ weights
        chance = np.exp(score - np.logaddexp.reduce(score, axis=1, keepdims=True))
        mean = np.einsum("nk,nkf->nf", chance, traits)
        slope = size @ (traits[np.arange(len(truth)), truth] - mean) - (weights - PRIOR)
        spread = np.einsum("n,nk,nkf,nkg->fg", size, chance, traits, traits) - np.einsum("n,nf,ng->fg", size, mean, mean)
        weights = weights + np.clip(np.linalg.solve(spread + np.eye(len(PRIOR)), slope), -1, 1)
    return weights


def mentions(text: str, weights: np.ndarray) -> list[tuple[int, int, int, bool]]:
    """(start, kind, end, well formed) of all personal data in a text; what the field adds never overlaps a pattern's finds."""
    base = well_formed(text)
    found = [(*m, True) for m in base]
    if base:  # without any well-formed mention there is nothing to agree with
        field = Field()
        field.add(text, base)
        before = None
        for (start, end), verdict, kind in zip(field.spans, field.verdict, field.kinds(weights).tolist()):
            if not kind or verdict:
                before = None
            elif before and before[1] == kind - 1 and before[2] + 1 == start:
                before = (before[0], kind - 1, end, False)
                found[-1] = before
            else:
                before = (start, kind - 1, end, False)
                found.append(before)
    return sorted(found)


def find(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``personal_data``, the spans in code points (end exclusive) by start and kind, and ``redacted``, the text with each
    span replaced by its kind in angle brackets.

    A null text has no spans and stays null. Other columns stay; earlier ones of these two names are replaced.
    """
    documents = documents.drop("personal_data", "redacted")

    def annotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, texts = [], batch.column("text").to_pylist()
            for row, text in enumerate(texts):
                found = mentions(text or "", weights)
                spans.append([{"kind": KINDS[kind], "start": start, "end": end, "well_formed": base} for start, kind, end, base in found])
                texts[row] = redacted(text, found) if found else text
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("well_formed", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind), pa.array(texts, pa.string())],
                                             [*batch.schema.names, "personal_data", "redacted"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema]
    return documents.mapInArrow(annotate, ", ".join([*fields, f"personal_data {SPANS}", "redacted string"]))


def redacted(text: str, found: list[tuple[int, int, int, bool]]) -> str:
    """Overlapping spans, such as a card number inside a phone number, go under the name of the first."""
    parts, done = [], 0
    for start, kind, end, _ in found:
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the well-formed mentions, and all spans as kind:start:end."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find(documents, fit(documents))
    base = F.filter("personal_data", lambda s: s["well_formed"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed("personal_data").alias("spans"))
