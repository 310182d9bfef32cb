"""All stages one after another."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from riskframe.llm.pieces import Encoder, Vocabulary
from tests.llm.helpers import ODD, by_id, documents, prose

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def run(spark, path, texts, langs=None):
    documents(spark, texts, langs).write.parquet(str(path / "documents.parquet"))
    items = [(0, prose(900, 40)), (1, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(path / "benchmark.parquet"))
    return by_id(corpus_pipeline.run(spark, str(path)))


def test_each_stage_takes_effect(spark, tmp_path):
    # The key is made up for this test.
    texts = [prose(k, 80) for k in range(10)] + [prose(3, 80), prose(50, 30) + " " + prose(900, 40), "1 2 3", None, prose(4, 30) + " password=hunter2hunter2"]
    encoder = Encoder(Vocabulary.load())
    for name, langs in (("labelled", ["en"] * len(texts)), ("unlabelled", None)):
        found = run(spark, tmp_path / name, texts, langs)
        assert set(found) == {*range(10), 14}
        assert all(encoder.decode(found[k]["ids"]) == texts[k] for k in range(10))
        assert encoder.decode(found[14]["ids"]) == prose(4, 30) + " [SECRET]"


def test_odd_texts_and_no_texts(spark, tmp_path):
    assert set(run(spark, tmp_path / "odd", ODD)) == {3, 5, 6, 7, 8}
    assert run(spark, tmp_path / "none", []) == {}
