"""Vector clusters, spelling variants and personal data against brute force.  All texts are made up."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelspark.llm.clusters import clustered
from panelspark.llm.personal import luhn, mod_97, personal_data, personal_findings, spans, without_personal_data
from panelspark.llm.queries import documents_with_personal_data
from panelspark.llm.spelling import CountTrie, near_words, one_edit_apart, spelling_variants


def lloyd(rows, k, rounds, scale):
    """Plain k-means in Python's own whole numbers."""
    rows = [(i, [math.floor(x * scale) for x in v]) for i, v in rows]
    centers = [v for _, v in sorted(rows)[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for done in range(rounds + 1):
        nearest = [min(range(len(centers)), key=lambda c: (far(v, centers[c]), c)) for _, v in rows]
        if done < rounds:
            for c in range(len(centers)):
                if own := [v for (_, v), n in zip(rows, nearest) if n == c]:
                    centers[c] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((i, n, far(v, centers[n])) for (i, v), n in zip(rows, nearest)), centers


@pytest.mark.parametrize("kind, spread", [("float", 1), ("double", 1e5)])  # beyond 2**53, floats can't hold the squares
def test_clusters_equal_plain_kmeans(spark, kind, spread):
    draw = random.Random(5)
    rows = [(i, [spread * (draw.choice([-1, 0, 2]) + round(draw.random(), 2) / 2) for _ in range(4)]) for i in range(400)]
    rows = spark.createDataFrame([*rows, rows[0], rows[7]], f"vec_id long, vector array<{kind}>")
    odd = spark.createDataFrame([(900, None), (901, [1.0, None, 2.0, 3.0]), (902, [1.0, math.nan, 2.0, 3.0]), (903, [math.inf] * 4), (904, [1.0]), (905, []), (None, [1.0] * 4)], rows.schema)
    got, clusters = clustered(rows.union(odd).withColumn("cluster", F.lit("x")), F.col("vec_id"), k=7, rounds=4, width=4, scale=256)
    want, centers = lloyd([(r["vec_id"], r["vector"]) for r in rows.collect()], 7, 4, 256)
    assert sorted(map(tuple, got.collect())) == want
    assert [r["centroid"] for r in clusters.orderBy("cluster").collect()] == centers
    assert {r["cluster"]: r["inertia"] for r in clusters.collect()} == {c: sum(d for _, n, d in want if n == c) for c in range(7)}


def test_clusters_of_few_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<float>")
    assert clustered(empty, F.col("vec_id"), 3, 2, 4)[0].isEmpty()
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, vector array<float>")
    assert [tuple(r) for r in clustered(same, F.col("vec_id"), 5, 2, 2)[0].orderBy("vec_id").collect()] == [(0, 0, 0), (1, 0, 0), (2, 0, 0)]


def test_one_edit_apart():
    assert all(one_edit_apart(*p) for p in [("abc", "abd"), ("abc", "abcd"), ("abc", "xabc"), ("aab", "ab"), ("é", "e")])
    assert not any(one_edit_apart(*p) for p in [("abc", "abc"), ("abc", "acb"), ("abc", "abcde"), ("abc", "bcd")])


def test_trie_finds_every_near_word():
    draw = random.Random(2)
    words = sorted({"".join(draw.choice("enté") for _ in range(draw.randint(4, 7))) for _ in range(900)} | {"n" * 40, "n" * 41, "n" * 39 + "e"})
    trie = CountTrie(words)
    got = {(trie.words[a], trie.words[b]) for i, j in trie.near() for a, b in zip(i, j)}
    assert got == {(a, b) for a in words for b in words if one_edit_apart(a, b)}


@pytest.mark.parametrize("block", [5, 100_000])  # small blocks are split into many parts
def test_spelling_variants_equal_brute_force(spark, block, monkeypatch):
    draw = random.Random(3)
    base = ["".join(draw.choice("aenrst") for _ in range(7)) for _ in range(12)]
    texts = [None, "", "1234 ...", "Ärzte×Été", *(w + " " for w in base)]
    for w in base:
        texts += [" ".join([w.upper()] * 320), f"{w[:3]}x{w[3:]}," * 25, f"{w[:3]}xx{w[3:]}," * 2, f"{w[:2]}{w[3:]}s;" * 3, f"{w[:6]}é " * 2]
    texts.append("z" * 30_000 + " " + "z" * 30_000 + " " + "z" * 30_001 + "." + "z" * 30_001)
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in n.items() if len(w) >= 7 and c >= 2}
    want = {}
    for w in n:
        near = [v for v in n if one_edit_apart(w, v)]
        best = min(near, key=lambda v: (-n[v], v), default=None)
        want[w] = (n[w], len(near), best if near and n[best] >= 10 * n[w] else None)
    monkeypatch.setattr(near_words, "__defaults__", (block,))
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    got = spelling_variants(docs).collect()
    assert {r["word"]: (r["n"], r["n_near"], r["form"]) for r in got} == want and len(got) == len(want)
    for r in got:
        last = r["word"]
        while want[last][2]:
            last = want[last][2]
        assert r["root"] == last and r["form_n"] == (n[r["form"]] if r["form"] else None)
    assert any(want[r["form"]][2] for r in got if r["form"])  # some lead on
    assert spelling_variants(docs.where("false")).isEmpty()


PATTERNS = {  # the plain rules, slow on long texts
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) < 256),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= sum(c.isdigit() for c in m) <= 19 and luhn(re.sub("[ -]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= sum(c.isdigit() for c in m) <= 15),
}


def plain_spans(text):
    found = [(m.start(), i, kind, m.end()) for i, (kind, (p, ok)) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if ok(m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_digests_of_personal_data(spark, data_root):
    tables = f"{data_root}/sf0.001"
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = documents_with_personal_data(spark, tables).collect()
    assert len(rows) == len(texts) and sum(r["n_email"] + r["n_ip"] + r["n_card"] + r["n_phone"] for r in rows) > 0
    for r in rows:
        want = plain_spans(texts[r["doc_id"]])
        counts = Counter(kind for kind, _, _ in want)
        assert [r[f"n_{kind}"] for kind in PATTERNS] == [counts[kind] for kind in PATTERNS]
        assert r["base_sha256"] == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in want).encode()).hexdigest()


def test_base_spans_equal_plain_rules():
    draw = random.Random(4)
    parts = ["a@b.c", "x.y", "@", "@d", ".org", "_", "%", "1", "42", "255", "256", ".", ".", "-", " ", "+", "+1", "(555) ", "é", "4111 1111 1111 1111", "0004", "٣"]
    for _ in range(4000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(1, 14)))
        assert [(s["kind"], s["start"], s["end"]) for s in spans(text) if s["base"]] == plain_spans(text), text


def test_checksums_and_context():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod_97("GB82WEST12345698765432") and not mod_97("GB82WEST12345698765431")
    kinds = lambda text: [(s["kind"], text[s["start"]:s["end"]]) for s in spans(text)]
    assert kinds("Pay to GB82 WEST 1234 5698 7654 32.") == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert kinds("call me at 555-123-4567 today") == [("phone", "555-123-4567")]
    assert kinds("part 555-123-4567 fits") == [] and kinds("her ssn is 123-45-6789") == [("social", "123-45-6789")]
    assert kinds("released 2021-03-04, invoice 123-45-6789, section 3.2.1") == []
    assert spans("pay by visa 4111111111111111")[0]["score"] > spans("see 4111111111111111")[0]["score"] > spans("order 4111111111111111")[0]["score"]


def test_personal_findings_of_odd_rows(spark):
    long_ = "1" * 200_000 + "a" * 200_000 + " x@y.org " + "+1" * 50_000 + "1." * 50_000
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "é a@b.org, 10.0.0.1", 0), (3, "é a@b.org, 10.0.0.1", 0), (4, long_, 0)], "doc_id long, text string, spans int")
    rows = personal_findings(docs).orderBy("doc_id").collect()
    assert [(r["doc_id"], [(s["kind"], s["start"], s["end"]) for s in r["spans"]]) for r in rows[:4]] == [
        (1, []), (2, []), (3, [("email", 2, 9), ("ip", 11, 19)]), (3, [("email", 2, 9), ("ip", 11, 19)])]
    assert ("email", 400_001, 400_008) in [(s["kind"], s["start"], s["end"]) for s in rows[4]["spans"]]
    clean = docs.where("doc_id = 3").select(without_personal_data(F.col("text"), personal_data(F.col("text")))).first()[0]
    assert clean == "é [email], [ip]" and personal_findings(docs.where("false")).isEmpty()
