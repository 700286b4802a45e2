"""Learned operators, by accuracy on documents that training leaves out."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import common, fingerprints, language, quality, toxicity
from tests.conftest import data_dir


@pytest.mark.parametrize("function, label, least", [(quality.quality_scores, "quality", 0.97), (toxicity.toxicity_scores, "toxic", 0.93)])
def test_classifiers_hold_on_unseen_documents(spark, function, label, least):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = function(spark, folder).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_language_holds_on_unseen_documents(spark):
    folder = data_dir("sf0.01")
    found = language.document_languages(spark, folder).where("held_out").join(common.documents(spark, folder), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.97


def test_language_of_texts_without_letters(spark):
    model = language.train(spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de")], "text string, lang string"))
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "die katze"), (5, "THE cat")], "doc_id bigint, text string")
    assert {r.doc_id: r.lang_pred for r in language.predict(docs, model).collect()} == {1: "und", 2: "und", 3: "und", 4: "de", 5: "en"}


def test_untrained_classifiers_score_every_row(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 6), (3, "a text", 7)], "doc_id bigint, text string, score int")
    none = spark.createDataFrame([], "text string, label int")
    assert [r.score for r in quality.score(docs, *quality.train(none)).collect()] == [0.5] * 3
    assert [r.score for r in toxicity.score(docs, *toxicity.train(none)).collect()] == [0.5] * 3


def test_fingerprints_tell_edits_from_other_texts(spark):
    docs = common.documents(spark, data_dir("sf0.01"))
    found = fingerprints.compare_edited(docs, fingerprints.lexicon(*fingerprints.document_frequencies(docs)))
    row = found.agg(F.count("*").alias("n"), F.avg("near_edited").alias("edited"), F.avg("near_next").alias("next")).first()
    assert row.n == docs.count() and row.edited > 0.25 and row.next < 0.05
    texts = found.join(docs, "doc_id").groupBy("text").agg(F.countDistinct("fingerprint").alias("n"))
    assert texts.where("n > 1").isEmpty()


def test_terms_of_one_document_are_never_in_the_lexicon():
    frequencies = np.array([0, 1, 2])
    assert all(fingerprints.lexicon(frequencies, total).tolist() == [False, False, True] for total in (3, 99, 100, 1000))
