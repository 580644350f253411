"""Personal data in texts: known formats, completed by a skip-chain conditional random field.

Known formats are e-mail addresses, IP addresses, payment cards and international phone numbers. The
field labels every token with a digit or an at sign: neighbouring tokens share a potential, and so do
tokens of one document that repeat the same digits or letters however far apart (the skip chains), each
by way of one node that they share. Known formats have fixed labels, which the shared nodes take over.
Loopy message passing makes the labels agree, so a number that appears once in a known format is also
found where it is written in another way, however often. Potentials are log ratios counted on a sample of the documents, with
the known formats as labels.

Texts are scanned whole; a null text counts as empty. Positions count characters; ends are exclusive.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind only saves tries inside a run of digits, none of which could match.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*")
#: Documents in the labelled sample (expected number; picked by a keyed hash of the id).
SAMPLE_DOCUMENTS = 20_000
#: Messages of a document have settled when none changes by more than this (in log probability).
SETTLED = 1e-3
#: Each round takes a little less of the new messages, so that those that swing settle too.
FIRST_STEP, STEP_DECAY, LAST_STEP = 0.5, 0.999, 1e-3
#: A token is personal data of a kind if the field gives it at least this probability.
LEAST_PROBABILITY = 0.9
_CHAIN, _SKIP = 0, 1


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the known formats: leftmost non-overlapping matches of each kind that hold."""
    found, last = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        # The local part is the run of its characters before the at sign, after the last address.
        start = m.start()
        while start > last and _is_local(text[start - 1]):
            start -= 1
        if start < m.start():
            found.append((0, start, m.end()))
            last = m.end()
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((1, m.start(), m.end()))
    for m in _CARD.finditer(text):
        if 13 <= m.end() - m.start() and 13 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and _luhn(digits):
            found.append((2, m.start(), m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((3, m.start(), m.end()))
    return found


def _is_local(char: str) -> bool:
    return char.isascii() and (char.isalnum() or char in "._%+-")


@dataclass
class Graph:
    """The tokens of many documents as one graph: its edges stay within documents."""

    doc: list[int]
    start: list[int]
    end: list[int]
    label: list[int]  # 0 none, else 1 + kind, by the known formats
    features: list[tuple[str, ...]]
    edges: list[tuple[int, int, int]]
    first: list[int]  # the first token of the document with the same digits or letters


def _shape(token: str) -> str:
    shape = re.sub("[0-9]", "9", re.sub(r"[^\W\d_]+", "a", token))
    return shape if len(shape) < 24 else shape[:24] + "~"


def build_graph(texts: list[str], spans: list[list[tuple[int, int, int]]]) -> Graph:
    g = Graph([], [], [], [], [], [], [])
    for doc, (text, known) in enumerate(zip(texts, spans)):
        last: dict[str, int] = {}
        known = sorted(known, key=lambda s: s[1])
        at, before = 0, None
        for m in _TOKEN.finditer(text):
            token = m[0].rstrip(".,;:!?\"')")
            start, end, node = m.start(), m.start() + len(token), len(g.doc)
            while at < len(known) and known[at][2] <= start:
                at += 1
            label = next((1 + k for k, a, b in known[at : at + 4] if a < end and start < b), 0)
            joined = before is not None and g.end[before] + 1 == start
            g.doc.append(doc), g.start.append(start), g.end.append(end), g.label.append(label)
            g.features.append((_shape(token), f"{len(token)}", "+" + _shape(token)[:3]))
            if joined:
                g.edges.append((before, node, _CHAIN))
            digits = re.sub("[^0-9]", "", token)
            key = digits if len(digits) >= 4 else token.lower()
            if key in last:
                g.edges.append((last[key], node, _SKIP))
            g.first.append(g.first[last[key]] if key in last else node)
            last[key] = before = node
    return g


@dataclass(frozen=True)
class Field:
    unary: dict[str, list[float]]  # log P(label | feature)
    pairs: tuple[np.ndarray, np.ndarray]  # by edge type: log of joint over independent label probability

    def marginals(self, g: Graph) -> np.ndarray:
        """P(label) of every token after message passing along the edges, all documents at once."""
        labels, n = len(KINDS) + 1, len(g.doc)
        if not n:
            return np.empty((0, labels))
        flat = [0.0] * labels
        own = np.array([np.mean([self.unary.get(f, flat) for f in fs], axis=0) for fs in g.features])
        doc, label, first = np.array(g.doc), np.array(g.label), np.array(g.first)
        # One more node for all tokens that repeat each other. It has the label of their known formats, if any.
        tied = np.flatnonzero(np.bincount(first, minlength=n)[first] > 1)
        heads, shared = np.unique(first[tied], return_inverse=True)
        seen = np.bincount(shared * labels + label[tied], minlength=len(heads) * labels).reshape(-1, labels)
        seen[:, 0] = 0
        own = np.concatenate([own, np.zeros((len(heads), labels))])
        fixed = np.concatenate([label, seen.argmax(axis=1)])
        at = np.flatnonzero(fixed)
        own[at] = -np.inf
        own[at, fixed[at]] = 0

        chain = np.array([e[:2] for e in g.edges if e[2] == _CHAIN], int).reshape(-1, 2)
        # The potential of repeats has the earlier token first.
        opens = first[tied] == tied
        a = np.concatenate([chain[:, 0], np.where(opens, tied, n + shared)])
        b = np.concatenate([chain[:, 1], np.where(opens, n + shared, tied)])
        kind = np.repeat([_CHAIN, _SKIP], [len(chain), len(tied)])
        own = own + self._messages(own, a, b, np.stack(self.pairs)[kind], np.concatenate([doc[chain[:, 0]], doc[tied]]))
        return np.exp(own - np.logaddexp.reduce(own, axis=1)[:, None])[:n]

    @staticmethod
    def _messages(own: np.ndarray, a: np.ndarray, b: np.ndarray, potential: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """The sum of the settled messages to each node, over edges from ``a`` to ``b`` within documents."""
        to_a, to_b = np.zeros((2, len(a), own.shape[1]))

        def gathered(edges: np.ndarray | slice) -> np.ndarray:
            target, message = np.concatenate([a[edges], b[edges]]), np.concatenate([to_a[edges], to_b[edges]])
            return np.stack([np.bincount(target, column, len(own)) for column in message.T], axis=1)

        live, step = np.arange(len(a)), FIRST_STEP
        while len(live) and step > LAST_STEP:
            belief = own + gathered(live)
            new_b = np.logaddexp.reduce((belief[a[live]] - to_a[live])[:, :, None] + potential[live], axis=1)
            new_a = np.logaddexp.reduce((belief[b[live]] - to_b[live])[:, None, :] + potential[live], axis=2)
            change_b = new_b - np.logaddexp.reduce(new_b, axis=1)[:, None] - to_b[live]
            change_a = new_a - np.logaddexp.reduce(new_a, axis=1)[:, None] - to_a[live]
            to_b[live] += step * change_b
            to_a[live] += step * change_a
            moving = np.maximum(np.abs(change_a), np.abs(change_b)).max(axis=1) > SETTLED
            live = live[np.isin(doc[live], doc[live[moving]])]
            step *= STEP_DECAY
        return gathered(slice(None))


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [t or "" for t in batch.text]
        g = build_graph(texts, [known_spans(t) for t in texts])
        counts = Counter(("f" + f, y, 0) for fs, y in zip(g.features, g.label) for f in fs)
        counts.update((f"e{kind}", g.label[a], g.label[b]) for a, b, kind in g.edges)
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["what", "a", "b", "n"])


def train_field(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Field:
    share = min(1.0, sample_documents / max(1, docs.count()))
    picked = docs.where(F.pmod(F.xxhash64(F.lit(13), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    counts = picked.select("text").mapInPandas(_counts, "what string, a int, b int, n long")
    totals = counts.groupBy("what", "a", "b").agg(F.sum("n").alias("n")).where("n > 1 or what like 'e%'").collect()
    labels = len(KINDS) + 1
    seen: dict[str, np.ndarray] = {}
    pairs = np.full((2, labels, labels), 0.5)
    for r in totals:
        if r.what[0] == "e":
            pairs[int(r.what[1]), r.a, r.b] += r.n
        else:
            seen.setdefault(r.what[1:], np.full(labels, 0.1))[r.a] += r.n
    joint = pairs / pairs.sum(axis=(1, 2), keepdims=True)
    ratio = np.log(joint / (joint.sum(axis=2, keepdims=True) * joint.sum(axis=1, keepdims=True)))
    return Field({f: np.log(c / c.sum()).tolist() for f, c in seen.items()}, (ratio[0], ratio[1]))


def _added(g: Graph, p: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(document, kind, start, end) of tokens outside the known spans; neighbours of a kind are joined."""
    run = None
    for i in np.flatnonzero((p[:, 1:].max(axis=1) >= LEAST_PROBABILITY) & (np.array(g.label) == 0)) if len(p) else ():
        doc, kind, start, end = g.doc[i], int(p[i, 1:].argmax()), g.start[i], g.end[i]
        if run and run[:2] == (doc, kind) and run[3] + 1 == start:
            run = (*run[:3], end)
            continue
        if run:
            yield run
        run = (doc, kind, start, end)
    if run:
        yield run


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """Columns: doc_id, known and added: arrays of (kind, start, end), kind an index into KINDS."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch.text]
            known = [known_spans(t) for t in texts]
            g = build_graph(texts, known)
            added: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for doc, *span in _added(g, field.marginals(g)):
                added[doc].append(tuple(span))
            as_rows = [[[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in part] for part in (known, added)]
            yield pd.DataFrame({"doc_id": batch.doc_id, "known": as_rows[0], "added": as_rows[1]})

    spans = "array<struct<kind:int,start:int,end:int>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        find, f"doc_id long, known {spans}, added {spans}"
    )


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of the spans by kind, then start, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
