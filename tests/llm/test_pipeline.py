"""The whole pipeline on a small table: each stage's decisions take effect in the next."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from eventkeel.llm.queries import tokenizer_file


def test_encoded_documents_come_from_what_every_stage_kept(spark, tiny, monkeypatch):
    tables = {}

    def keep(rows, label):
        tables[label] = stored(rows, label)
        return tables[label]

    stored = corpus_pipeline.stored
    monkeypatch.setattr(corpus_pipeline, "stored", keep)
    encoded = corpus_pipeline.run(spark, tiny).toPandas()
    docs = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    texts, ids = dict(docs.select("doc_id", "text").collect()), {r.doc_id for r in docs.select("doc_id").collect()}
    steps = [tables[f"pipeline-{name.replace(' ', '-')}"] for name, _ in corpus_pipeline.STAGES]
    for step in steps[:-1]:
        assert step.columns == docs.columns
        left = {r.doc_id for r in step.select("doc_id").collect()}
        assert left and left <= ids
        ids = left
    assert steps[1].select(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).distinct().count() == steps[1].count()
    assert sorted(encoded["doc_id"]) == sorted(r.doc_id for r in steps[-2].select("doc_id").collect())
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.no_truncation()
    assert all(list(tokens) == tokenizer.encode(texts[i], add_special_tokens=False).ids for i, tokens in zip(encoded["doc_id"], encoded["token_ids"]))
