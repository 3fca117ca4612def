"""Stages that turn documents into training sequences, on small texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars int, row string, kept boolean, terms string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Texts made up for the tests: ordinary ones, and odd rows after them."""
    rng = random.Random(2)
    stems = ["".join(rng.choices("abcdeiost", k=rng.randint(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(stems, k=n))
    good = [prose(rng.randint(80, 200)) for _ in range(80)]
    item = prose(40)
    rows = [(i, t) for i, t in enumerate(good)]
    rows += [(100, good[0] + " end"), (101, f"{prose(60)} {item} {prose(60)}"), (102, f"{prose(80)} zb@mail.example.com {prose(20)}")]
    rows += [(103, None), (104, ""), (105, "### " * 300), (None, good[1]), (None, prose(90)), (None, "### " * 400), (7, good[7]), (7, good[7]), (106, prose(30_000))]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or ""), "r", True, "t") for i, t in rows], COLUMNS)
    return docs.repartition(3), item


def ids(df):
    return sorted((r.doc_id is None, r.doc_id or 0) for r in df.collect())


def test_quality_rules_drop_noise_with_and_without_an_id(spark, corpus):
    docs, _ = corpus
    kept = corpus_pipeline.keep_good_documents(spark, docs, "")
    assert kept.columns == docs.columns
    left = {r.text for r in kept.collect()}
    assert not left & {None, "", "### " * 300, "### " * 400}
    assert kept.where("doc_id < 80").count() == 82


def test_one_row_of_each_document_and_of_each_group_of_copies_stays(spark, corpus):
    docs, _ = corpus
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    got = kept.collect()
    named = [r.doc_id for r in got if r.doc_id is not None]
    assert len(named) == len(set(named)) and 7 in named and len({0, 100} & set(named)) == 1
    texts = [r.text for r in got if r.text]
    assert len(texts) == len(set(texts))


def test_documents_with_benchmark_items_go(spark, corpus, scratch_dir):
    docs, item = corpus
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = corpus_pipeline.drop_benchmark_text(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    assert ids(kept) == ids(docs.where("doc_id is null or doc_id != 101"))


def test_private_data_is_replaced_in_place(spark, corpus):
    docs, _ = corpus
    clean = corpus_pipeline.remove_private_data(spark, docs, "")
    assert clean.columns == docs.columns and ids(clean) == ids(docs)
    row = clean.where("doc_id = 102").first()
    assert "<email>" in row.text and "zb@" not in row.text and row.n_chars == len(row.text)


def test_every_row_is_packed_and_empty_tables_stay_empty(spark, corpus, scratch_dir):
    docs, _ = corpus
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    assert packed.where("piece = 0").count() == docs.count()
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where(F.lit(False)), scratch_dir).count() == 0


def test_a_copy_with_a_paragraph_added_goes(spark):
    text = " ".join(f"word{i}" for i in range(100))
    texts = [text, f"{text}\n" + " ".join(f"more{i}" for i in range(20)), f"{text}\n" + " ".join(f"other{i}" for i in range(40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()) == [0, 2]
