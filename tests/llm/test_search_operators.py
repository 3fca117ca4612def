"""Searches over documents against brute force on small texts."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatlens.llm import decontaminate, disclosure, jaccard_join, license_scan, repeated_lines, revisits

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, node string, start string"


def frame(spark, texts, ids=None):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "n", "s") for i, t in zip(ids or range(len(texts)), texts, strict=True)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def families():
    """Texts with near copies, chains of edits and exact copies."""
    rng = random.Random(11)
    stems = ["".join(rng.choices("abcdeiost", k=rng.randint(2, 9))) for _ in range(500)]
    texts = [None, "", " ", "one two", "ONE two", "one two three"]
    for _ in range(25):
        words = rng.choices(stems, k=rng.randint(4, 150))
        for _ in range(rng.randint(1, 12)):
            texts.append(" ".join(words))
            if rng.random() < 0.8:
                words = list(words)
                words[rng.randrange(len(words))] = rng.choice(stems)
    return texts


def shingle_set(text):
    fold = str.maketrans({c: c + 32 for c in range(65, 91)})
    words = WORD.findall((text or "").translate(fold))
    return {tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("task_shingles", [1 << 20, 300])
def test_components_equal_brute_force(spark, families, monkeypatch, task_shingles):
    monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", task_shingles)  # small tasks leave more to the exact search
    monkeypatch.setattr(jaccard_join, "GROUP_SETS", 1000 if task_shingles > 300 else 3)
    sets = [shingle_set(t) for t in families]
    group = list(range(len(sets)))
    for x in range(len(sets)):
        for y in range(x):
            both = len(sets[x] & sets[y])
            if both and 100 * both >= 85 * len(sets[x] | sets[y]) and group[x] != group[y]:
                low, high = sorted((group[x], group[y]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(frame(spark, families)).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}
    assert jaccard_join.similar_documents(frame(spark, families).limit(0)).count() == 0
    nameless = jaccard_join.similar_documents(frame(spark, ["a b c d e"] * 3, [None, 4, 4])).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in nameless if r.doc_id) == [(4, 4), (4, 4)]


def test_sketches_tell_long_documents_apart(spark):
    """Long texts that share frequent passages but are far from a link are not compared in full."""
    rng = np.random.default_rng(8)
    shared = rng.integers(1 << 63, size=900, dtype=np.uint64)
    other = lambda n: rng.integers(1 << 63, size=n, dtype=np.uint64)
    sets = [np.unique(np.concatenate([shared, other(2100)])) for _ in range(12)]
    sets.append(np.unique(np.concatenate([sets[0][:2900], other(300)])))  # links with the first, and has more shingles
    rows = []
    for node, own in enumerate(sets):
        firsts, sketches = jaccard_join.first_in_parts(own, np.zeros(len(own), np.uint64), 85)
        first_part = 1 << jaccard_join.halvings(int(jaccard_join.least_overlap(len(own), 85)))
        for shingle in firsts.tolist():
            part = 1 << (shingle >> 53 & 15)
            part += shingle & (part - 1)
            sketch = sketches[(part - first_part) * jaccard_join.WORDS :][: jaccard_join.WORDS].tolist()
            rows.append((shingle, shingle, True, 0, node, len(own), node, False, sketch))
    columns = "meeting long, shingle long, same_block boolean, block long, node long, n_shingles long, component long, passive boolean, sketch array<long>"
    meetings = spark.createDataFrame(rows, columns).repartition(2, "meeting").sortWithinPartitions("meeting")
    for nearest in (False, True):
        assert {tuple(r) for r in jaccard_join.alike_pairs(meetings, 85, nearest).collect()} == {(0, 12)}


def test_repeated_passages_are_cut_once(spark):
    rng = random.Random(4)
    words = lambda n: " ".join("".join(rng.choices("abcdeiost", k=6)) for _ in range(n))
    passage = ". ".join(words(9) for _ in range(6)) + "."
    texts = [f"{words(30)}.\n{passage}\n{words(9)}", f"É {words(12)}\n{passage.upper()}\n{words(5)}.", words(80), f"a short line\n{words(40)}", f"a short line\n{words(40)}", None, ""]
    docs = frame(spark, texts)
    found = repeated_lines.repeated_passages(docs).collect()
    found.sort(key=lambda r: r.doc_id)
    assert [(r.doc_id, r.kept_doc_id, r.n_words) for r in found] == [(1, 0, 54), (4, 3, 3)]
    assert texts[1][found[0].start : found[0].end] == passage.upper()
    assert texts[0][found[0].kept_start :].startswith(passage)
    left = {r.doc_id: r.text for r in repeated_lines.without_passages(docs, repeated_lines.repeated_passages(docs)).collect()}
    cut = {1: passage.upper(), 4: "a short line"}
    assert left == {i: t.replace(cut[i], "") if i in cut else t for i, t in enumerate(texts)}
    assert repeated_lines.repeated_passages(docs.limit(0)).count() == 0


def test_whole_lines_go_at_any_length_and_clauses_only_in_long_runs(spark):
    long = ", ".join(f"clause {i} with several words" for i in range(6))
    texts = ["Share this page\nfirst text, with a clause of its own\nEnd", f"new\nSHARE  this page\nEnd\nother, with a clause of its own\n{long}", f"start, {long}, stop\nnew\nnew", f"begin, {long}, halt"]
    got = {}
    for r in repeated_lines.repeated_passages(frame(spark, texts)).collect():
        got.setdefault(r.doc_id, set()).add((texts[r.doc_id][r.start : r.end], r.n_words, r.kept_doc_id))
    assert got == {1: {("SHARE  this page\nEnd", 4, 0)}, 2: {(f"{long.rpartition(', ')[0]},", 25, 1), ("new\nnew", 2, 1)}, 3: {(f"{long},", 30, 1)}}


def test_benchmark_items_are_found_where_they_are(spark, monkeypatch):
    rng = random.Random(6)
    stems = ["".join(rng.choices("abcdeiost", k=5)) for _ in range(2000)]
    items = [" ".join(rng.choices(stems, k=rng.randint(8, 60))) for _ in range(30)] + ["tiny item", "", None]
    texts = [" ".join(rng.choices(stems, k=300)) for _ in range(60)]
    planted = {(d, d % 30) for d in range(0, 60, 3)}
    for doc, item in planted:
        texts[doc] = f"{texts[doc][:900]} {items[item].upper()} {texts[doc][900:]}"
    docs = frame(spark, [*texts, None, "", "a tiny item here"])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    for limit in (2_000_000, 300):  # one index, and several
        monkeypatch.setattr(decontaminate, "MAX_INDEX_WORDS", limit)
        got = decontaminate.contaminated(docs, decontaminate.benchmark_items(benchmark)).collect()
        assert {(r.doc_id, r.item_id) for r in got} == planted | {(62, 30)}
    answered = spark.createDataFrame([(1, items[3], items[4])], "item_id bigint, question string, answer string")
    assert decontaminate.contaminated(docs, answered).count() == 0  # no text has both
    assert decontaminate.contaminated(docs, answered.limit(0)).count() == 0


def test_private_data_and_terms_that_reveal_it(spark):
    # Addresses and numbers made up for the test.
    filler = ["plain words and contact about rivers number %d" % i for i in range(200)]
    clue = [f"{a} contact Zaphodius at zb@mail.example.com {b}" for a, b in (("today", "please"), ("never", "again"), ("always", "kindly"), ("maybe", "soon"))]
    texts = [*clue, "Zaphodius was here", "card 4111 1111 1111 1111, ip 10.0.0.300 or 10.0.0.7, call +1 (614) 555-8001!", None, "", "a@b.c_d@e.f 1.2.3.4.5.6.7.8", *filler]
    docs = frame(spark, texts)
    got = {r.doc_id: r for r in disclosure.private_spans(docs).collect()}
    assert (got[5].n_email, got[5].n_ip, got[5].n_card, got[5].n_phone) == (0, 1, 1, 1)
    assert got[5].spans == "card:5:24,ip:43:51,phone:58:75"
    assert got[8].spans == "email:0:5,email:5:11,ip:12:19,ip:20:27"
    assert got[4].spans == "term:0:9" and got[6].spans == got[7].spans == ""
    assert "term" not in "".join(got[i].spans for i in range(9, 200))
    clean = {r.doc_id: r.text for r in disclosure.sanitised(docs).collect()}
    assert clean[0] == "today contact <term> at <email> please" and clean[6] is None and clean[9] == texts[9]
    assert disclosure.private_spans(docs.limit(0)).count() == 0


def test_terms_anywhere_in_a_document_reveal_rare_values(spark):
    # Names and addresses made up for the test.
    rng = random.Random(8)
    stems = ["".join(rng.choices("abcdeiost", k=6)) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(stems, k=n))
    twice = [f"Quillonia {prose(40)} write to qb@mail.example.com {prose(30)}" for _ in range(2)]
    once = f"{prose(40)} 10.1.2.3 {prose(40)} neighbourly"
    copied = f"{prose(40)} copycat {prose(20)} 10.9.8.7 {prose(40)}"
    alone = [f"{prose(30)} write {prose(30)} lonely{''.join(rng.choices('abcdeiost', k=9))}" for _ in range(300)]
    texts = [*twice, once, copied, f"{copied} {prose(2)}", *alone]
    got = {r.doc_id: r.spans for r in disclosure.private_spans(frame(spark, texts)).collect()}
    assert all(got[i].startswith("term:0:9,email:") and got[i].count("term") == 1 for i in (0, 1))
    assert not any("term" in got[i] for i in range(2, len(texts)))


def test_licence_notices(spark):
    noise = " ".join(f"w{i}" for i in range(300))
    texts = [f"{noise}\nReleased under the MIT License.\n{noise}", "licensed under cc by-nc 4.0", f"{noise} license", None, "", "Licensed under the Apache license, version 2.0 Released under the MIT License"]
    docs = frame(spark, texts)
    got = sorted((r.doc_id, r.license, r.start_word <= 300) for r in license_scan.license_matches(docs).collect())
    assert got == [(0, "MIT", True), (1, "CC-BY-NC-4.0", True), (5, "Apache-2.0", True), (5, "MIT", True)]
    assert license_scan.license_matches(docs.limit(0)).count() == 0


def test_licence_texts_and_headers_of_many_kinds(spark):
    texts = [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "10. Each time you redistribute the Program (or any work based on the Program), the recipient automatically receives a license from the original licensor to copy, distribute or modify the Program subject to these terms and conditions. You may not impose any further restrictions on the recipients' exercise of the rights granted herein. You are not responsible for enforcing compliance by third parties to this License.",
    ]
    got = {(r.doc_id, r.license) for r in license_scan.license_matches(frame(spark, texts)).collect()}
    assert {(0, "CC-BY-SA-4.0"), (1, "ISC"), (2, "MPL-2.0"), (3, "GPL-2.0")} <= got


def test_short_licence_notices_are_never_missed(spark):
    rng = random.Random(3)
    noise = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    texts = [f"{noise(8 + i % 8)} _Released under the MIT License_ {noise(16)}" for i in range(3000)] + ["_Licensed under CC BY-NC 4.0_"]
    got = license_scan.license_matches(frame(spark, texts)).select("doc_id").distinct().count()
    assert got == len(texts)


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda day, hour=0: dt.datetime(2024, 1, day, hour)
    rows = [
        (1, "http://www.A.org/x/#top", at(1), "response", {"ETag": '"1"', "Content-Length": "9", "Date": "old"}),
        (2, "https://a.org:443/x", at(3, 1), "response", {"ETag": '"2"'}),
        (3, "a.org/x", at(3), "revisit", {"etag": 'W/"1"', "Content-Length": "0", "Date": "new"}),
        (4, "a.org/x", at(3, 1), "revisit", {}),
        (5, "a.org/x", at(3, 2), "revisit", {"etag": '"1"'}),
        (6, "a.org/y", at(9), "revisit", None),
        (7, None, None, "revisit", None),
    ]
    records = spark.createDataFrame(rows, "record_id bigint, url string, captured_at timestamp, record_type string, headers map<string,string>")
    got = {r.record_id: (r.response_id, r.status, r.headers) for r in revisits.resolve_revisits(records).collect()}
    assert got[3] == (1, "resolved", {"content-length": "9", "etag": 'W/"1"', "date": "new"})
    assert got[4][:2] == (1, "unchecked") and got[5][:2] == (None, "changed")
    assert got[6][:2] == got[7][:2] == (None, "missing")
    assert revisits.resolve_revisits(records.limit(0)).count() == 0


def test_base_spans_equal_a_plain_search_in_long_and_odd_texts(spark):
    # Numbers and addresses made up for the test.
    rng = random.Random(9)
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        return {"email": True, "ip": all(int(x) <= 255 for x in value.split(".")) if kind == "ip" else True, "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    def spans(text: str) -> str:
        found = [(m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text) if valid(kind, m[0])]
        return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))

    parts = ["4111 1111 1111 1111", "4111-1111-1111-1111 5", "10.0.0.7", "1.2.3.4.5.6.7.8", "300.1.1.1", "+1 (614) 555-8001", "a.b@c.d.e", "é", "x@y", "12", " ", "-", "  ", "+", ".", "@", "5500 0055 5555 5559", "word"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", ", "]) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    texts += ["".join(f"{rng.randrange(10**6)}, " for _ in range(30_000)), " ".join(f"n{i}@mail.example.com" for i in range(5_000)), "1 " * 50_000, None]
    # The plain search would take hours for the last text.
    docs = frame(spark, [*texts, "7" * 100_000])
    got = {r.doc_id: r for r in disclosure.private_spans(docs).collect()}
    assert got[len(texts)].spans == ""
    for i, text in enumerate(texts):
        assert got[i].base_sha256 == hashlib.sha256(spans(text or "").encode()).hexdigest(), (text or "")[:80]


def test_other_columns_of_private_documents_keep_their_names_and_values(spark):
    text = "write to zb@mail.example.com"  # made up for the test
    names = ["terms", "row", "_doc", "value", "n_docs", "_base"]
    docs = frame(spark, [text, None]).select("doc_id", "text", *(F.lit(n).alias(n) for n in names))
    got = disclosure.sanitised(docs)
    assert got.columns == docs.columns
    assert {tuple(r) for r in got.collect()} == {(0, "write to <email>", *names), (1, None, *names)}
