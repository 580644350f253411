"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. Within a source every document has an expected number of
copies, a little higher for longer documents. The whole part of it is certain; the rest is its chance
of one more copy. Documents are ranked by the odds of a keyed random number over the odds of that
chance, and are taken in this order as long as they fit into the source's words: a sample of fixed
size with unequal probabilities. A document larger than the words still needed is passed over. The gap
left when no other fits is closed with the document whose size is nearest to it, if that is better.

Everything that depends on documents is an aggregate over all of them. The driver sees one row per
source and size class and, in each step of the search, at most 256 counts per source; sources are named
collections, thousands at most.

Nulls: a null text has size 0 and its expected copies are those of the shortest documents; a null source
is a source of its own, last in the order. Rows that repeat id and text are taken or left together, and count
with the words of all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autoledger.llm.common import written

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 2
#: Expected copies grow by this power of a document's size class (a doubling of its size).
LENGTH_PREFERENCE = 0.05
FANOUT = 256
SPANS = "spans array<struct<above:double,below:double,most:double>>"


def source_targets(
    sizes: dict[str | None, int], weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = MOST_COPIES
) -> dict[str | None, float]:
    """Target words per source: ``share`` of all words dealt by weight, none above ``most`` times its size.

    Sources take the weights in turn, in code point order with null last. What a source can't hold
    is dealt again among the others by weight until none is above its limit.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, targets = share * sum(sizes.values()), list(names), {}
    while open_:
        per_weight = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if per_weight * weight[s] >= most * sizes[s]]
        if not full:
            return targets | {s: per_weight * weight[s] for s in open_}
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
        open_ = [s for s in open_ if s not in targets]
    return targets


def expected_copies(words: dict[int, int], target: float, most: float = MOST_COPIES) -> dict[int, float]:
    """Expected copies per size class, so that the expected words are ``target`` and no class is above ``most``."""
    pull = {c: 2 ** (LENGTH_PREFERENCE * c) for c in words}
    full: set[int] = set()
    while len(full) < len(words):
        rest = {c: n for c, n in words.items() if c not in full}
        total = sum(pull[c] * n for c, n in rest.items())
        rate = (target - sum(most * words[c] for c in full)) / total if total else 0.0
        over = {c for c in rest if rate * pull[c] >= most}
        if not over:
            return {c: most if c in full else max(0.0, rate * pull[c]) for c in words}
        full |= over
    return {c: float(most) for c in words}


def _with_source(rows: DataFrame, values: list[tuple], schema: str) -> DataFrame:
    """``rows`` with columns that the driver has worked out per source (and size class).

    They are broadcast: at most one row per source and doubling of size.
    """
    keys = ["source", "size_class"] if "size_class" in schema else ["source"]
    table = rows.sparkSession.createDataFrame(values, schema)
    table = table.select(*[F.col(c).alias(f"of_{c}") if c in keys else F.col(c) for c in table.columns])
    same = [rows[c].eqNullSafe(table[f"of_{c}"]) for c in keys]
    return rows.join(F.broadcast(table), same).drop(*[f"of_{c}" for c in keys])


def _measured(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with what the mix needs of each row: its size, size class and keyed random number."""
    return docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        # 53 random bits as a number between 0 and 1
        "u": (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53),
    })


def _ranked(rows: DataFrame, plan: list[tuple]) -> DataFrame:
    ranked = _with_source(
        rows.withColumn("size_class", F.floor(F.log2(F.col("size") + 1)).cast("int")),
        plan,
        "source string, size_class int, source_size long, target double, certain int, chance double",
    )
    odds = (F.col("u") / (1 - F.col("u"))) / (F.col("chance") / (1 - F.col("chance")))
    # The rank lies between 0 and 1 and orders documents like their odds; without a chance it is null.
    return ranked.withColumn("rank", F.when(F.col("chance") > 0, F.least(odds / (1 + odds), F.lit(1 - 2.0**-53))))


def _units(docs: DataFrame, seed: int) -> DataFrame:
    """One row per document with its size, the rows that repeat it, and the words of all these rows."""
    measured = _measured(docs.select("doc_id", "source", "text"), seed).drop("text")
    units = measured.groupBy("doc_id", "source", "size", "u").agg(F.count("*").alias("rows"))
    return written(units.withColumn("words", F.col("size") * F.col("rows")), "mix-sizes")


def _in_spans() -> Column:
    """Whether a document is in one of its source's spans of ranks and not larger than the span takes."""
    rank, words = F.col("rank"), F.col("words")
    inside = F.exists("spans", lambda s: (rank > s["above"]) & (rank < s["below"]) & (words <= s["most"]))
    return F.coalesce(inside, F.lit(False))


def _copies(ranked: DataFrame, cuts: list[tuple]) -> DataFrame:
    drawn = _in_spans() | F.coalesce(F.col("rank") == F.col("last"), F.lit(False))
    return _with_source(ranked, cuts, f"source string, {SPANS}, last double").withColumn(
        "copies", F.col("certain") + drawn.cast("int")
    )


def _fitting(ranked: DataFrame, need: dict[str | None, float], least: dict[str | None, int]) -> dict[str | None, list[tuple]]:
    """The spans of ranks (above, below, most) in which the documents of at most so many words are taken.

    A span ends at the first document that no longer fits; the next one passes over all that are larger
    than the words still needed. ``need`` is left with the words that no document fits into; ``least``
    has the words of each source's smallest document.
    """
    spans: dict[str | None, list[tuple]] = {s: [] for s in need}
    # Where each source's search stands: its span so far, and the first slot and width of the slots to count.
    at = {s: (-1.0, n, 0.0, 1 / FANOUT) for s, n in need.items() if s in least and n >= least[s]}
    while at:
        near = _with_source(
            ranked, [(s, *a) for s, a in at.items()], "source string, above double, most double, low double, width double"
        )
        near = near.withColumn("slot", F.floor((F.col("rank") - F.col("low")) / F.col("width")))
        near = near.where(f"rank > above and words <= most and slot >= 0 and slot < {FANOUT}")
        slots: dict[str | None, list[tuple]] = {}
        for r in near.groupBy("source", "slot").agg(F.sum("words"), F.min("rank"), F.max("rank")).collect():
            slots.setdefault(r[0], []).append(tuple(r[1:]))
        for s, (above, most, low, width) in list(at.items()):
            for slot, words, first, last in sorted(slots.get(s, [])):
                if words > need[s]:
                    break
                need[s] -= words
            else:
                spans[s].append((above, 1.0, most))
                del at[s]
                continue
            if first < last:  # several documents: look into the slot
                at[s] = (above, most, low + slot * width, width / FANOUT)
                continue
            spans[s].append((above, first, most))
            at[s] = (first, need[s], 0.0, 1 / FANOUT)
            if need[s] < least[s]:
                del at[s]
    return spans


def _sample(units: DataFrame, weights: tuple[float, ...], share: float) -> tuple[list[tuple], list[tuple]]:
    """What the copies of a document depend on: values per source and size class, and per source."""
    size_class = F.floor(F.log2(F.col("size") + 1)).cast("int").alias("size_class")
    by_source: dict[str | None, dict[int, int]] = {}
    least: dict[str | None, int] = {}
    smallest = F.min(F.when(F.col("words") > 0, F.col("words"))).alias("least")
    for r in units.groupBy("source", size_class).agg(F.sum("words").alias("words"), smallest).collect():
        by_source.setdefault(r.source, {})[r.size_class] = r.words
        if r.least:
            least[r.source] = min(r.least, least.get(r.source, r.least))
    totals = {s: sum(c.values()) for s, c in by_source.items()}
    targets = source_targets(totals, weights, share)
    plan, need = [], {}
    for s, words in by_source.items():
        need[s] = targets[s]
        for c, e in expected_copies(words, targets[s]).items():
            plan.append((s, c, totals[s], targets[s], int(e), float(e - int(e))))
            need[s] -= int(e) * words[c]
    ranked = _ranked(units, plan)
    spans = _fitting(ranked, need, least)

    # The document that closes the gap best, if any does better than leaving it.
    gaps = _with_source(ranked, [(s, spans[s], float(need[s])) for s in spans], f"source string, {SPANS}, gap double")
    closest = gaps.where(~_in_spans() & F.expr("rank is not null and words > 0 and words < 2 * gap")).groupBy("source").agg(
        F.min_by("rank", F.struct(F.abs(F.col("words") - F.col("gap")), "rank")).alias("last")
    )
    last = {r.source: r.last for r in closest.collect()}
    return plan, [(s, spans[s], last.get(s)) for s in spans]


def mix_sources(
    docs: DataFrame, seed: int = 17, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5
) -> DataFrame:
    """How many copies of each document the mix takes.

    Columns: doc_id, source, size (words), source_size, target (its source's), copies, taken (size times copies).
    """
    units = _units(docs, seed)
    plan, cuts = _sample(units, weights, share)
    each = _copies(_ranked(units, plan), cuts).withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    return each.select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(
    docs: DataFrame, seed: int = 17, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5
) -> DataFrame:
    """The rows of the mix, with the columns of ``docs``: each document as often as it is taken."""
    units = _units(docs, seed)
    plan, cuts = _sample(units, weights, share)
    # Written, so that its true size decides how it is joined: it is empty unless rows repeat.
    repeated = written(units.where("rows > 1").select(F.col("source").alias("of"), F.col("u").alias("at"), "words"), "mix-repeats")
    rows = docs.select("doc_id", "source", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rows = _measured(rows, seed).drop("text")
    rows = rows.join(repeated, (rows["u"] == repeated["at"]) & rows["source"].eqNullSafe(repeated["of"]), "left").drop("of", "at")
    rows = rows.withColumn("words", F.coalesce("words", "size"))
    taken = _copies(_ranked(rows, plan), cuts).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
