"""The toxicity lexicon: folding, matching, exceptions and accuracy on held-out documents."""

from __future__ import annotations

import pytest

from skyrisk.llm import queries
from skyrisk.llm.toxic_lexicon import Lexicon, fit_lexicon, fold, lexicon_hits, toxicity
from tests.conftest import sf_dir


def test_disguised_words_fold_to_the_plain_one():
    assert {fold(w) for w in ("GRUMBLE", "grumblе", "grúmble", "GRUMBL3", "grum­ble", "ｇｒｕｍｂｌｅ")} == {"grumble"}


def test_hits_begin_words_and_pass_over_exceptions(spark):
    lexicon = Lexicon({"grum": 2.0, "grumble": 3.0, "snarl": 1.0}, frozenset({"grumpus", "snarl gently"}))
    texts = [  # made-up words stand for insults
        ("You GRUMBL3R, snarling", 4.0, 2), ("a grumpus and ungrumble", 0.0, 0), ("they snarl\ngently, they snarl", 1.0, 1),
        ("", 0.0, 0), (None, 0.0, 0), ("...", 0.0, 0), ("x" * 50_000 + " grumble", 3.0, 1),
    ]
    rows = spark.createDataFrame([(i, t[0]) for i, t in enumerate(texts)], "id int, text string")
    got = {r["id"]: r["h"] for r in rows.select("id", lexicon_hits(lexicon)("text").alias("h")).collect()}
    assert [(got[i]["weight"], got[i]["hits"]) for i in range(len(texts))] == [t[1:] for t in texts]


def test_learned_entries_weights_and_exceptions(spark):
    clean = [(f"the quiet river runs {i} grumbleweed grows here", 0) for i in range(60)]
    toxic = [(f"you {w} the quiet river runs {i}", 1) for i in range(30) for w in ("grumbler", "grumbled")]
    rows = spark.createDataFrame(clean + toxic + [(None, 1), ("", 0), ("you", None)], "text string, label int")
    lexicon = fit_lexicon(rows, min_ratio=1.5)
    assert any(stem.startswith("grumble") for stem in lexicon.weights) and "river" not in lexicon.weights
    scored = spark.createDataFrame([("a grumbler",), ("a river",), ("grumbleweed",), ("",)], "text string").select(toxicity(lexicon)["score"])
    scores = [r[0] for r in scored.collect()]
    assert scores[0] > 0.5 > scores[1] == scores[2] == scores[3]


@pytest.mark.parametrize("labels", [[], [0, 0], [1]])
def test_without_both_labels_nothing_is_toxic(spark, labels):
    lexicon = fit_lexicon(spark.createDataFrame([("a b", y) for y in labels], "text string, label int"))
    assert lexicon.weights == {}
    assert spark.createDataFrame([("a b",)], "text string").select(toxicity(lexicon)["score"]).first()[0] == 0


def test_held_out_documents(spark):
    root = sf_dir("0.01")
    scored = queries.toxicity_scores(spark, root)
    assert scored.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    judged = scored.filter("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").dropna(subset=["toxic"]).collect()
    caught = [r["predicted"] for r in judged if r["toxic"] == 1]
    wrong = [r["predicted"] for r in judged if r["toxic"] == 0]
    assert sum(caught) / len(caught) >= 0.7 and sum(wrong) / len(wrong) <= 0.05
