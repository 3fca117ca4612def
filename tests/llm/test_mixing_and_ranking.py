"""Source mixing, ranked search and hard negatives against plain Python, on small tables with odd rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from beatlens.llm import lexical_search, source_mix
from beatlens.llm.hard_negatives import hard_negatives
from beatlens.llm.lexical_search import ranked_documents
from beatlens.llm.source_mix import mixed, weighted_targets

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def ranked_plainly(docs: list[tuple], items: list[tuple], top: int) -> set[tuple]:
    found = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n, total = len(found), sum(sum(c.values()) for _, c in found)
    df = Counter(t for _, c in found for t in c)
    out = set()
    for item_id, text in items:
        scores = []
        for doc_id, counts in found:
            m = 75 + 25 * sum(counts.values()) * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text) if t in counts)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out |= {(item_id, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scores)[:top])}
    return out


def test_ranking_equals_plain_python(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "INDEX_DOCS", 16)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 40)
    # Made-up texts: shared words, ties, a NULL, an empty and a very long text, terms beyond ASCII.
    docs = [(i, " ".join(f"w{(i * k) % 17}" for k in range(1, 3 + i % 9))) for i in range(90)]
    docs += [(100, None), (101, ""), (102, "w1 W1 Éclair straße_w2 日本"), (103, "w3, " * 60_000), (None, "w1 w2"), (104, "w5 w6"), (105, "w5 w6")]
    items = [(1, "w1 w2 w2 É"), (2, None), (3, ""), (4, "w5 W6!"), (5, "éclair Straße 日本"), (6, "unknown"), (7, "w3 w4 w16"), (7, "w3 w4 w16")]
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id bigint, text string, score int").repartition(5)
    got = ranked_documents(table, spark.createDataFrame(items, "item_id bigint, text string"), top=7)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == ranked_plainly(docs, items, 7)


def test_ranking_without_documents_or_items(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert ranked_documents(docs.limit(0), items).collect() == []
    assert ranked_documents(docs, items.limit(0)).collect() == []


def test_hard_negatives_equal_plain_python(spark):
    # Made-up vectors with many ties; ids 200 and up must not take part.
    vectors = [(i, i % 3, [((i * 7) % 11) / 8, ((i * 5) % 7 - 3) / 8, -1.0 if i % 13 == 0 else 0.5]) for i in range(120)]
    odd = [(200, None, [1.0, 1.0, 1.0]), (201, 1, None), (202, 1, [1.0, None, 1.0]), (203, 1, [float("nan"), 1.0, 1.0]), (204, 2, [float("inf"), 1.0, 1.0]), (None, 1, [9.0, 9.0, 9.0])]
    table = spark.createDataFrame(vectors + odd + vectors[:20], "vec_id bigint, label int, embedding array<double>")
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in vectors}
    expected = set()
    for a in range(0, 120, 10):
        score = {i: sum(x * y for x, y in zip(v, whole[a][1])) for i, (_, v) in whole.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and whole[i][0] == whole[a][0]][:5]:
            inside = [i for i in order if whole[i][0] != whole[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            expected |= {(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(inside[:3])}
    rows = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("b", 100), ("a", 10), (None, 1000), ("é", 400)], "source string, source_size bigint")
    got = {r.source: r.target for r in weighted_targets(sizes).collect()}
    # In order a, b, é, NULL with weights 5, 2, 1, 5: a and b are full, é and NULL share the rest 1 to 5.
    assert got == pytest.approx({"a": 20.0, "b": 200.0, "é": (2265 - 220) / 6, None: (2265 - 220) * 5 / 6})


def test_sources_reach_their_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "GROUP_DOCS", 50)
    # Made-up texts: one source holds a third of all rows, languages differ between sources.
    docs = [(i, "x " * (1 + i * 37 % 211), f"s{i % 7 if i % 3 else 0}", ("en", "de", None)[i % 5 % 3]) for i in range(3000)]
    docs += [(5000, None, "s1", "en"), (5001, "", None, None), (5002, "y\t" * 9000, "s2", "de"), *[(6000, "z z z", None, "en")] * 300]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, source string, lang string, size int")
    rows = [r.asDict() for r in mixed(table).collect()]
    assert Counter((r["doc_id"], r["size"]) for r in rows) == Counter((d[0], len((d[1] or "").split())) for d in docs)
    assert all(r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 2 for r in rows)
    by_source = defaultdict(list)
    for r in rows:
        by_source[r["source"]].append(r)
    for own in by_source.values():
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.01)
    again = mixed(table.repartition(7)).collect()
    assert Counter(map(str, rows)) == Counter(str(r.asDict()) for r in again)
    assert mixed(table.limit(0)).collect() == []


def test_languages_keep_their_share_where_sources_allow_it(spark):
    # The source that grows is mostly German, the one that shrinks has both.
    cells = [("a", "de", 900, 1000, 1500.0), ("a", "en", 100, 1000, 1500.0), ("b", "de", 1000, 3000, 1500.0), ("b", "en", 2000, 3000, 1500.0)]
    table = spark.createDataFrame(cells, "source string, lang string, size bigint, source_size bigint, target double")
    rate = {(r.source, r.lang): r.rate for r in source_mix.balanced_rates(table).collect()}
    taken = {(s, lang): size * rate[s, lang] for s, lang, size, _, _ in cells}
    for source in "ab":
        assert taken[source, "de"] + taken[source, "en"] == pytest.approx(1500, rel=1e-6)
    uniform = 900 * 1.5 + 1000 * 0.5
    wish = 3000 * 1900 / 4000
    assert abs(taken["a", "de"] + taken["b", "de"] - wish) < 0.3 * abs(uniform - wish)
