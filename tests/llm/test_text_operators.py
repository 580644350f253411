"""Toxicity, encoding, secrets, personal data, pages, vectors and shards. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from autoledger.llm import personal_data, secret_scan
from autoledger.llm.html_layout import render
from autoledger.llm.subword_dropout import Encoder, copy_key, encode_documents
from autoledger.llm.toxicity import toxicity, train
from autoledger.llm.training_shards import places, write_training_shards
from autoledger.llm.vector_search import nearest_vectors

ODD = ["", None, " ", "a", "  two  spaces ", "\n\tx\r\n", "ﬁ😀 ▁ x ▁", "\x00\x01", "x" * 3000, "é" * 70 + " " * 40]


def _texts(n: int, seed: int = 1) -> list[str]:
    rnd = random.Random(seed)
    return [" ".join("".join(rnd.choices("aeinrst", k=rnd.randint(1, 12))) for _ in range(rnd.randint(1, 60))) for _ in range(n)]


def test_sentences_are_located_from_document_labels(spark):
    rnd = random.Random(2)
    rows = []
    for i, text in enumerate(_texts(800)):
        bad = i % 5 == 0  # "grobian" stands for an insult; only whole documents are labelled
        words = text.split(" ")
        if bad:
            words.insert(rnd.randrange(len(words) + 1), "grobian")
        rows.append((i, f"First one. {' '.join(words)}. Last one", int(bad)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (9999, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 4] + [(None, 1), (7, None)], "doc_id long, toxic int")
    score = toxicity(train(docs, labels))
    got = {r.doc_id: r for r in docs.select("doc_id", "text", score("text").alias("t")).collect()}
    wrong = [i for i, _, y in rows if i % 4 == 0 and (got[i].t.score >= 0.3) != bool(y)]
    assert not wrong
    for i, text, y in rows:
        if y:
            assert any("grobian" in text[s.start : s.end] for s in got[i].t.offending)
    assert 0 <= got[9999].t.score < 0.3 and 0 <= got[None].t.score < 0.3
    # A clean text stays clean at any length, and one bad sentence in it is still found.
    clean = " ".join(t for _, t, y in rows if not y)
    clean *= 1 + 1_000_000 // len(clean)
    long = spark.createDataFrame([(0, clean), (1, f"{clean}. A grobian came. {clean}")], "doc_id long, text string")
    quiet, loud = (r.t for r in long.select(score("text").alias("t")).collect())
    assert quiet.score < 0.3 and not quiet.offending
    assert loud.score >= 0.3 and len(loud.offending) == 1


def test_encoding_equals_the_library_without_dropout_and_is_lossless_with_it():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own, library = Encoder(path), SentencePieceProcessor(model_file=path)
    texts = _texts(60) + [t for t in ODD if t and "▁" not in t]
    keys = np.arange(len(texts), dtype=np.uint64)
    with np.errstate(over="ignore"):
        plain = own.encode(texts, keys, 0.0, 1)
        assert [x.tolist() for x in plain] == library.encode(texts)
        some = [own.encode(texts, keys, 0.2, seed) for seed in (1, 1, 2)]
        none = own.encode(texts, keys, 1.0, 1)
    assert all(own.decode(x) == t for ids in (*some, none) for x, t in zip(ids, texts))
    assert all((a == b).all() for a, b in zip(some[0], some[1]))
    assert sum(map(len, plain)) < sum(map(len, some[0])) < sum(map(len, none))
    assert any(len(a) != len(b) for a, b in zip(some[0], some[2]))


def test_encoding_odd_rows(spark):
    docs = spark.createDataFrame([(i % 4 or None, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    got = encode_documents(docs).collect()
    assert len(got) == len(ODD) and all(r.lossless and r.n_ids == len(r.ids) for r in got)
    assert encode_documents(docs.limit(0)).count() == 0


def test_every_occurrence_of_a_word_draws_its_own_dropout(spark):
    own = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    with np.errstate(over="ignore"):
        ids = own.encode(["international"] * 3000, np.arange(3000, dtype=np.uint64), 0.1, 1)
        # The same pieces come out when no word is remembered from before.
        again = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).encode(["international"], np.array([2999], np.uint64), 0.1, 1)
    assert len({tuple(x.tolist()) for x in ids}) > 20
    assert again[0].tolist() == ids[-1].tolist()
    copies = spark.createDataFrame([(1, " ".join(_texts(5)))] * 4, "doc_id long, text string")
    assert len({tuple(r.ids) for r in encode_documents(copies, key=copy_key()).collect()}) == 4


# Invented credentials in the known formats, and some that just miss them.
SECRETS = [
    'x password="abcdef123" y', "token=ab secret=token:abcdefgh", "API_KEY : zzzzzz, Passwd=short", "AKIA" + "B7" * 9, "AKIAKIA" + "C" * 14,
    "AKIASHORT", "é " + "0a" * 15 + " f00d", "secret = '" + "9f" * 20 + "'", "😀 token=abcdef", "password=password=password=", None, "",
]


def test_secret_spans_equal_plain_matching(spark):
    docs = spark.createDataFrame(list(enumerate(SECRETS)), "doc_id long, text string")
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = secret_scan.find_secrets(docs, [0.0] * 128 * 128)
    got = {r.doc_id: r.s for r in found.select("doc_id", secret_scan.span_text(found["known"]).alias("s")).collect()}
    for i, text in enumerate(SECRETS):
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text or "") if len(m[1]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        assert got[i] == ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in sorted(want))


def test_character_models_tell_random_strings_from_words(spark):
    rnd = random.Random(4)
    known = [f"{t} password={''.join(rnd.choices('0123456789abcdef', k=18))} end" for t in _texts(300)]
    ratios = secret_scan.train_ratios(spark.createDataFrame(list(enumerate(known)), "doc_id long, text string"))
    texts = ["key Zq8Lr2Xv9Kp4Wn7Tb3Yc", "word internationalisations", "number 4111111111111111111"]  # made up
    got = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ratios)
    assert {r.doc_id: len(r.random) for r in got.collect()} == {0: 1, 1: 0, 2: 0}


# Invented addresses and numbers.
PERSONAL = [
    "a.b@mail.example.com, x@y z@w.de_q@r.st", "@a.b@c.d", "1.2.3.4.5.6.7.8 300.1.1.1 001.2.3.4", "4111 1111 1111 1111 and 4111-1111-1111-1112",
    "+1 (555) 555-0100 ext", "+1 555 4111111111111111", "é +49 30 5550100.", None, "",
]


def test_personal_data_equals_plain_matching():
    patterns = (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    )

    def holds(kind: int, s: str) -> bool:
        digits = [int(c) for c in s if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
        return (True, all(int(p) <= 255 for p in s.split(".")) if kind == 1 else False, 13 <= len(digits) <= 19 and luhn, 9 <= len(digits) <= 15)[kind]

    for text in PERSONAL:
        want = [(k, m.start(), m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text or "") if holds(k, m[0])]
        assert sorted(personal_data.known_spans(text or "")) == want


def test_repeated_numbers_share_their_label(spark):
    rnd = random.Random(6)
    rows = []
    for i, text in enumerate(_texts(400)):
        number = f"555-{rnd.randrange(1000, 9999)}"
        rows.append((i, f"{text} +1 (555) {number} {text} {rnd.randrange(99)} ends"))
    rows += [(1000, "call +1 (555) 555-1234 now or later, again 555-1234 please"), (1001, None), (1002, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs, personal_data.train_field(docs)).collect()}
    text = rows[-3][1]
    assert [text[s.start : s.end] for s in got[1000].added] == ["555-1234"]
    assert got[1001].known == got[1002].added == []


def test_all_repeats_of_a_known_number_are_found(spark):
    rnd = random.Random(8)
    rows = []
    for i, text in enumerate(_texts(400)):  # invented numbers
        phone, order = f"+1 (555) 555-{rnd.randrange(1000, 9999)}", rnd.randrange(10000, 99999)
        rows.append((i, f"{phone} {text} {order} {text} {phone} {text} {order} ends"))
    bare = " or ".join(["5551234"] * 25)
    rows += [(1000, f"call +1 (555) 555-1234 then {bare} now"), (1001, f"call {bare} then +1 (555) 555-1234 now")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    field = personal_data.train_field(docs.where("doc_id < 1000"))
    found = personal_data.find_personal_data(docs.where("doc_id >= 1000"), field).collect()
    for r in found:
        text = dict(rows)[r.doc_id]
        assert [text[s.start : s.end] for s in r.added] == ["5551234"] * 25


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>One<p>Two <b>bo</b>ld\n text<br>line", "One\n\nTwo bold text\nline"),
        ("<ul><li>a<li>b<ol start=3><li>x<li>y</ol><li>c</ul>", "- a\n- b\n  3. x\n  4. y\n- c"),
        ("<table><tr><th>Name<th>Qty<tr><td>apple<td>3<tr><td>kiwi fruit<td>12</table>", "Name        Qty\napple       3\nkiwi fruit  12"),
        ("a<div hidden>no</div><script>if (a<b) x</script><div style='display: none'>no</div>b", "ab"),
        ("<pre>a\n  b</pre>c &amp; d", "a\n  b\n\nc & d"),
        ("<head><title>T</title><p>Text", "Text"),
        ("<html><head>\n<meta charset=utf-8><style>p {}</style><title>T</title>\nText <b>on</b></head><body>x", "Text on\nx"),
        ("</p></div><b>x", "x"), (None, ""), ("", ""), ("<div>" * 3000 + "deep", "deep"),
    ],
)
def test_pages_are_laid_out(html, text):
    assert render(html)[1] == text


def test_odd_pages_do_no_harm():
    assert render("a<![foo]>b<![ x]>c<![CDATA[d]]>e")[1].startswith("ab")
    assert render("<svg><title>drawing</title></svg><title>page</title>x") == ("page", "x")
    assert render("<table><tr><td colspan=2>ab<td>c<tr><td>1<td>2<td>3</table>")[1] == "ab    c\n1  2  3"
    rows = "<tr><td>a<td>b" * 5000
    page = f"<table><tr><td>{'long ' * 10000}<td>x{rows}</table>"
    assert len(render(page)[1]) < 10 * len(page)
    tall = "<table><tr>" + f"<td>{'w' * 80}" * 100 + "<tr>" + "<td>" * 99 + "<td>" + "y<br>" * 5000 + "</table>"
    assert len(render(tall)[1]) < 20 * len(tall) + 1000


def test_vector_search_finds_the_nearest(spark):
    rnd = np.random.default_rng(1)
    centres = rnd.standard_normal((12, 16))
    x = centres[rnd.integers(0, 12, 6000)] + 0.6 * rnd.standard_normal((6000, 16))
    x[100:400] = x[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(7000, None), (7020, [0.0] * 16), (7040, [float("nan")] * 16), (7060, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 60 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    assert set(got) == set(range(0, 6000, 60))
    hits = 0
    for q, near in got.items():
        score = x @ x[q]
        score[q] = -np.inf
        hits += len({r.vec_id for r in near} & set(np.lexsort((np.arange(6000), -np.round(score, 9)))[:20].tolist()))
        assert [r.rank for r in near] == list(range(1, 21))
        assert all(r.score == pytest.approx(score[r.vec_id]) for r in near)
    assert hits >= 0.9 * 20 * len(got)
    few = nearest_vectors(vectors.where("vec_id < 5"), vectors.where("vec_id = 0")).collect()
    assert len(few) == 4


def test_places_are_a_permutation():
    for count in (1, 2, 3, 17, 1000, 4097):
        place = places(np.arange(count), count, key=9)
        assert sorted(place.tolist()) == list(range(count))
        assert (places(place, count, key=9, inverse=True) == np.arange(count)).all()


def test_shards_hold_every_text(spark, scratch):
    texts = _texts(150) + ODD
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    index = write_training_shards(docs, f"{scratch}/shards", key=3, tokens=64, per_shard=50).collect()
    count = len(index)
    assert sorted(r.place for r in index) == list(range(count))
    number = places(np.array([r.place for r in index]), count, key=3, inverse=True)
    stream, ids = b"", []
    for _, r in sorted(zip(number.tolist(), index)):
        with open(f"{scratch}/shards/shard-{r.shard:06d}.bin", "rb") as f:
            f.seek(r.offset)
            stream += f.read(64)
        ids += [i for i in r.doc_ids if not ids or i != ids[-1]]
    found = stream.replace(b"\xfe", b"").split(b"\xff")[:-1]
    assert [t.decode() for t in found] == [texts[i] or "" for i in ids]
    assert sorted(ids) == list(range(len(texts)))
