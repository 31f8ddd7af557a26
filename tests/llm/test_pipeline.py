"""Queries and pipeline stages over the sample tables, odd copies included."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from skyrisk.llm import queries

EVERY = [queries.token_ids, queries.near_duplicates, queries.quality_verdicts, queries.digest_likeness, queries.mixed_shards, queries.quality_scores, queries.source_mix, queries.languages, queries.toxicity_scores]


@pytest.mark.parametrize("query", EVERY, ids=lambda q: q.__name__)
def test_one_row_for_each_document(spark, query):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    assert query(spark, root).groupBy("doc_id").count().join(docs, "doc_id").filter("count = 1").count() == docs.count()


@pytest.mark.parametrize(("query", "label"), [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")])
def test_held_out_labels_are_predicted(spark, query, label):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", label).dropna()
    unseen = query(spark, root).filter("held_out").join(labels, "doc_id")
    counts = unseen.groupBy(label).agg({"*": "count", "predicted": "avg"}).toPandas().set_index(label)
    assert counts["count(1)"].min() > 50
    assert counts["avg(predicted)"][1] > 0.93 and counts["avg(predicted)"][0] < 0.07
