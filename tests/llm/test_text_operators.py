"""Token ids, packing, statistics and quality against plain Python on small texts."""

from __future__ import annotations

import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from beatlens.llm import outliers, packing, quality_model, repair_store
from beatlens.llm.text_arrays import powers, slices, words
from beatlens.llm.text_stats import with_text_counts
from beatlens.llm.token_ids import Encoder, tokenizer_file

# Texts made up for the tests, some deliberately odd.
ODD = ["", None, " ", "\n\n", "a", "one  two\n\n three \n", "it's don't 's", "Ünï çödé É é", "x y z", "<|endoftext|> a", "!!! ... ,,", "a, b. C, c.", "0 12 a1"]


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(5)
    stems = ["".join(rng.choices("abcdeiost", k=rng.randint(2, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(stems, k=rng.randint(1, 400))) + "." for _ in range(120)] + [" ".join(rng.choices(stems, k=6000))]
    rows = [(i, t, "en", "s", "x") for i, t in enumerate(ODD + texts + texts[:3])] + [(None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, start string").repartition(3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_whole_text(name, documents):
    encoder = Encoder(tokenizer_file(name))
    texts = [r.text or "" for r in documents.collect()]
    for _ in range(2):  # the second time every piece is remembered
        ids, bounds = encoder.encode(texts, 9)
        for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
            assert ids[a:b].tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 9]


def test_packing_places_every_piece_once(documents):
    path = tokenizer_file("byte_bpe_50k.json")
    placed = packing.pack_documents(documents, path).toPandas()
    encoder = Encoder(path)
    for row in documents.collect():
        ids, _ = encoder.encode([row.text or ""], 0)
        own = placed[placed.doc_id == row.doc_id] if row.doc_id is not None else placed[placed.doc_id.isna()]
        own = own.sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length[1:] == 2048).all()
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a : a + n].astype("<u4").tobytes()) for a, n in zip(own.start, own.length, strict=True)]
    for _, sequence in placed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert sequence.length.sum() <= 2048
    assert placed.sequence_id.nunique() <= -(-placed.length.sum() // 2048) + 1


def test_crossover_keeps_all_pieces():
    rng = np.random.default_rng(3)
    pieces = np.bincount(rng.integers(300, 1100, 500), minlength=2049)
    one, other = (packing.best_fit(pieces.copy(), 2048, rng, whim) for whim in (0.0, 0.4))
    best = packing.evolve([one, other], pieces, 2048, seed=1)[0]
    for found in (packing.crossed(one, other, pieces, 2048, rng), best):
        count = Counter()
        for pattern, times in found:
            assert sum(pattern) <= 2048
            for size in pattern:
                count[size] += times
        assert all(count[size] == n for size, n in enumerate(pieces))
    assert packing.used(best) <= packing.used(one)


def test_store_round_trip_and_random_access(spark, documents, scratch_dir):
    path = tokenizer_file("word_bpe_49k.json")
    repair_store.write_store(documents, path, 1, f"{scratch_dir}/store", block_tokens=5000)
    encoder, start = Encoder(path), 0
    found = repair_store.read_digests(spark, f"{scratch_dir}/store").orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in documents.collect()), key=lambda i: (i is not None, i))
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for row in found:
        ids, _ = encoder.encode([texts[row.doc_id]], 1)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
        start += len(ids)


def test_grammar_expands_any_range():
    rng = np.random.default_rng(1)
    ids = np.concatenate([np.tile(rng.integers(0, 50, 40), 200), np.zeros(5000, int), rng.integers(0, 9, 5000)]).astype(np.uint32)
    first, left, right, symbols = repair_store.compress(ids)
    raw = lambda x: x.astype("<u4").tobytes()
    block = repair_store.Block({"first_symbol": first, "rule_left": raw(left), "rule_right": raw(right), "rule_length": raw(repair_store.rule_lengths(first, left, right)), "symbols": raw(symbols)})
    assert len(symbols) < len(ids) / 3
    for a, b in [(0, len(ids)), (0, 0), (7999, 8003), (123, 124), (5000, 12000)]:
        assert (block.ids(a, b) == ids[a:b]).all()


def test_text_counts(documents):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    extra = documents.sparkSession.createDataFrame([(900, "a b c a b c\nx #\nx #\n\n \nx # "), (901, "é É <b>\r\n" * 3)], "doc_id bigint, text string")
    rows = documents.select("doc_id", "text").union(extra).where("doc_id is not null")
    texts = {r.doc_id: r.text or "" for r in rows.collect()}
    for row in with_text_counts(rows, "doc_id").collect():
        text = texts[row.doc_id]
        words, lines = word.findall(text), [x for x in text.split("\n") if word.search(x)]
        often = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if often[tuple(words[i : i + 3])] > 1}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want


def _prose_and_noise(spark):
    """400 plain texts, and 40 with a symbol after each word."""
    rng = random.Random(2)
    stems = ["".join(rng.choices("abcdeiost", k=rng.randint(2, 9))) for _ in range(3000)]
    text = lambda mark: " ".join(w + mark for w in rng.choices(stems, k=rng.randint(60, 300)))
    rows = [(i, text("***" if i % 11 == 0 else ""), "en", "s") for i in range(440)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"), {i for i in range(440) if i % 11 == 0}


def test_outliers_are_the_noisy_texts(spark, documents):
    docs, noisy = _prose_and_noise(spark)
    assert {r.doc_id for r in outliers.judge_documents(docs).where("not kept").collect()} == noisy
    odd = outliers.judge_documents(documents).collect()
    assert len(odd) == documents.count() and not any(r.kept for r in odd if r.n_words < 50)


def test_bulk_estimates_ignore_a_fifth_of_far_vectors(spark):
    rng = np.random.default_rng(4)
    near = rng.multivariate_normal([1, 2], [[1, 0.95], [0.95, 1]], 800)
    far = rng.multivariate_normal([3, 0], [[0.01, 0], [0, 0.01]], 200)
    rows = [(pool, float(x), float(y)) for pool, part in (("mixed", np.vstack([near, far])), ("one", near[:1])) for x, y in part]
    found = {r.pool: r for r in outliers.bulk_estimates(spark.createDataFrame(rows, "pool string, a double, b double"), ["a", "b"], np.array([0.01, 0.01])).collect()}
    assert found["mixed"].centre == pytest.approx([1, 2], abs=0.15)
    a, ab, _, b = found["mixed"].covariance
    assert ab / (a * b) ** 0.5 > 0.9
    assert found["one"].size == 1 and found["one"].centre == pytest.approx(near[0].tolist())


def test_small_sources_are_judged_mostly_by_their_language(spark):
    docs, noisy = _prose_and_noise(spark)
    small = docs.selectExpr("doc_id", "text", "lang", "case when doc_id % 11 = 0 and doc_id < 44 then 'noise' when doc_id < 44 then 'few' else source end as source")
    assert {r.doc_id for r in outliers.judge_documents(small).where("not kept").collect()} == noisy


def test_quality_is_learnt_from_good_examples_only(spark, documents):
    docs, noisy = _prose_and_noise(spark)
    labels = spark.createDataFrame([(i, 1) for i in range(0, 440, 2) if i not in noisy] + [(None, 1), (1, None)], "doc_id bigint, quality int")
    scored = quality_model.score_quality(docs, labels).where("held_out").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in scored)
    assert all((r.predicted == 0) == (r.doc_id in noisy) for r in scored)
    assert {r.score for r in quality_model.score_quality(documents, labels.limit(0)).collect()} == {0.5}


def test_empty_tables(spark, documents, scratch_dir):
    none = documents.limit(0)
    path = tokenizer_file("byte_bpe_50k.json")
    assert packing.pack_documents(none, path).count() == 0
    repair_store.write_store(none, path, 0, f"{scratch_dir}/none")
    assert repair_store.read_digests(spark, f"{scratch_dir}/none").count() == 0
    assert outliers.judge_documents(none).count() == 0
    assert quality_model.score_quality(none, none.selectExpr("doc_id", "1 as quality")).count() == 0


def test_ids_stay_right_when_words_are_forgotten(documents):
    encoder = Encoder(tokenizer_file("byte_bpe_50k.json"), remembered=60)
    texts = [r.text or "" for r in documents.collect()]
    for begin in range(0, len(texts), 7):
        ids, bounds = encoder.encode(texts[begin : begin + 7], 9)
        for text, a, b in zip(texts[begin : begin + 7], bounds[:-1], bounds[1:], strict=True):
            assert ids[a:b].tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 9]


def test_islands_return_a_whole_packing(spark):
    pieces = np.bincount(np.random.default_rng(1).integers(300, 1100, 400), minlength=2049)
    found = packing.search(spark, pieces, islands=4, rounds=2)
    assert np.array_equal(np.bincount([size for p, n in found for size in p * n], minlength=2049), pieces)


def test_words_are_hashed_alike_wherever_they_stand():
    # Texts made up for the test; one word is longer than what is hashed at a time.
    long = "x" * 200_000
    (part,) = slices(pa.array([" ".join(["one", "Two"] * 80_000), None, f"two {long} one {long}"]), 1 << 21)
    found = words(part, fold_case=True)
    one, two = found.hashes[:2].tolist()
    many, last = found.hashes[:160_000], found.hashes[160_000:].tolist()
    assert found.offsets.tolist() == [0, 160_000, 160_000, 160_004]
    assert set(many[::2].tolist()) == {one} and set(many[1::2].tolist()) == {two}
    assert last == [two, last[1], one, last[1]] and len({one, two, last[1]}) == 3


def test_words_are_found_in_little_memory():
    (part,) = slices(pa.array([" ".join(["some", "words"] * 90_000)]), 1 << 21)
    powers.cache_clear()  # the tables for hashing count as well
    tracemalloc.start()
    words(part)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 * len(part.data)
