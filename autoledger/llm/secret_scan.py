"""Secrets in texts: known formats, and random-looking strings found by character Markov models.

Known formats are assignments of a password, token or key, access key ids and long hex strings. A string
of another format is judged by two character models, one of random strings and one of ordinary
identifiers and words: its score is the mean log-likelihood ratio per character step. Both models are
trained from labelled samples, the values of the known formats against the other long words of the same
texts. Everything runs as SQL expressions.

Texts are scanned whole; a null text counts as empty. Positions count characters; ends are exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Runs that are long enough; a shorter run holds no longer one.
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
LEAST_VALUE = 6
KINDS = ("assign", "access", "hex", "random")
#: What the character models judge: runs of at least 16 characters of keys and identifiers.
CANDIDATE = "[A-Za-z0-9+/_-]{16,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: Documents in the labelled sample (expected number; picked by a keyed hash of the id).
SAMPLE_DOCUMENTS = 3_000
#: Least mean log-likelihood ratio per step of a random string.
LEAST_RATIO = 1.8
_SPANS = "array<struct<start:int,end:int,kind:int,value:string>>"


def _matches(text: Column, pattern: str, kind: int, value_group: int = 0) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` with their places.

    The texts between matches come from splitting at the same pattern; a running sum of lengths gives
    the places.
    """
    between = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    parts = F.arrays_zip(between.alias("gap"), whole.alias("hit"), value.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), part["value"].alias("value"))
        return F.struct(
            end.alias("at"), F.when(part["hit"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span))).alias("spans")
        )

    found = F.aggregate(parts, start, step, lambda done: done["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(F.array().cast(_SPANS))


def _known(text: Column) -> Column:
    assigned = F.filter(_matches(text, ASSIGN, 0, 1), lambda s: F.length(s["value"]) >= LEAST_VALUE)
    return F.concat(assigned, _matches(text, ACCESS, 1), _matches(text, HEX, 2))


def _apart(spans: Column, others: Column) -> Column:
    """The spans that touch none of the others."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (s["start"] < o["end"]) & (o["start"] < s["end"])))


def train_ratios(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> list[float]:
    """Log-likelihood ratio of each character pair, random string against ordinary word, by 128 * first + second."""
    share = min(1.0, sample_documents / max(1, docs.count()))
    picked = docs.where(F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    text = F.coalesce("text", F.lit(""))
    spans = picked.select(text.alias("text"), _known(text).alias("known"))
    words = _apart(_matches(F.col("text"), "[A-Za-z0-9_-]{8,}", 3), F.col("known"))
    labelled = spans.select(F.explode(F.concat("known", words)).alias("s")).select(
        (F.col("s.kind") < 3).alias("random"), F.col("s.value").alias("value")
    )
    pairs = labelled.select(
        "random", F.explode(F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring("value", i, F.lit(2)))).alias("pair")
    ).where(F.length("pair") == 2)
    counts = {(r.random, r.pair): r.n for r in pairs.groupBy("random", "pair").agg(F.count("*").alias("n")).collect()}
    size = len(ALPHABET)

    def chances(random: bool, strength: float) -> dict[str, float]:
        """P(second | first); pairs seen seldom take after how often the second character occurs at all."""
        single = {b: 1 + sum(counts.get((random, a + b), 0) for a in ALPHABET) for b in ALPHABET}
        total = sum(single.values())
        found = {}
        for a in ALPHABET:
            row = strength + sum(counts.get((random, a + b), 0) for b in ALPHABET)
            found |= {a + b: (counts.get((random, a + b), 0) + strength * single[b] / total) / row for b in ALPHABET}
        return found

    # A random string is half one like those of the sample, half a uniform one: other secrets use other characters.
    random, word = chances(True, 1000.0), chances(False, 5.0)
    table = [0.0] * (128 * 128)
    for pair, chance in random.items():
        table[128 * ord(pair[0]) + ord(pair[1])] = math.log((chance + 1 / size) / 2) - math.log(word[pair])
    return table


def _ratio(value: Column, table: Column) -> Column:
    """Mean log-likelihood ratio over the steps of a string."""
    start = F.struct(F.lit(0).alias("before"), F.lit(0.0).alias("sum"))

    def step(done: Column, char: Column) -> Column:
        code = F.ascii(char)
        gain = F.when(done["before"] == 0, 0.0).otherwise(F.get(table, done["before"] * 128 + code))
        return F.struct(code.alias("before"), (done["sum"] + gain).alias("sum"))

    return F.aggregate(F.split(value, ""), start, step, lambda done: done["sum"]) / (F.length(value) - 1)


def find_secrets(docs: DataFrame, ratios: list[float], least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Columns: doc_id, known and random: arrays of (start, end, kind, value), kind an index into KINDS."""
    # The constant array is folded into one literal when the query is planned.
    table = F.split(F.lit(",".join(f"{r:.3f}" for r in ratios)), ",").cast("array<double>")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("doc_id", _known(F.col("text")).alias("known"), _matches(F.col("text"), CANDIDATE, 3).alias("words"))
    random = F.filter(_apart(F.col("words"), F.col("known")), lambda s: s["value"].rlike("[A-Za-z]") & (_ratio(s["value"], table) >= least_ratio))
    return rows.select("doc_id", "known", random.alias("random"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of the spans by start, then kind, joined by commas."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
