"""The pipeline on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from farebox.sources.tables import read_table
from tests.conftest import data_dir

CLASHING = ["row", "_row", "doc", "places", "others", "had_words", "bits", "component_id"]


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))


@pytest.fixture()
def folder(spark, scratch_dir):
    """Documents with nulls, repeated rows and ids, copies, a common passage and clashing columns."""
    rng = random.Random(8)
    passage, text = _words(rng, 60), _words(rng, 90).split()
    texts = {i: _words(rng, 50) for i in range(1, 9)}
    texts |= {i: f"{_words(rng, 40)} {passage} {_words(rng, 40)}" for i in range(10, 14)}
    texts |= {20: " ".join(text), 21: " ".join(text), 22: " ".join(text[:-1] + ["changed"]), 30: None, 31: "", 32: " "}
    rows = [*texts.items(), (1, texts[1]), (1, texts[2][::-1]), (None, _words(rng, 50)), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.withColumns({c: F.lit(c) for c in CLASHING}).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    for table in ("labels", "benchmark"):
        read_table(spark, data_dir("sf0.001"), table).write.parquet(os.path.join(scratch_dir, f"{table}.parquet"))
    return scratch_dir


def test_stages_keep_columns_and_clean_documents(spark, folder):
    docs = read_table(spark, folder, "documents")
    columns, n = docs.columns, docs.count()
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.stored(stage(spark, docs, folder), "test")
        assert docs.columns == columns, name
        assert docs.select(*CLASHING).distinct().collect() == [tuple(CLASHING)], name
        found = [r.doc_id for r in docs.orderBy("doc_id").collect()]
        assert set(range(1, 14)) - {9} <= set(found) and {30, 31, 32, 20, None} <= set(found), name
        if name == "toxicity":
            assert docs.count() == n
        if name == "line dedup":
            rows = docs.where("text is not null").orderBy("doc_id").collect()
            assert not {21, 22} & set(found) and all(r.n_chars == len(r.text) for r in rows)
            assert [len(r.text.split()) for r in rows if r.doc_id in (10, 11)] == [140, 80]
    # Copies are gone, and of rows that share an id those with texts of their own stay.
    assert found.count(1) == 2 and found.count(None) == 2


def test_run_packs_what_is_left(spark, folder):
    rows = pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} >= {1, 10, 13, 20, 30, None}
    assert not {21, 22} & {r.doc_id for r in rows}


def test_empty_documents(spark, folder):
    docs = read_table(spark, folder, "documents").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
