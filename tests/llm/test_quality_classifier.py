"""Test the quality classifier against a reference gradient descent fit and on gibberish text."""

import random
import re
import string

import numpy as np

from tallyhouse.llm import queries
from tallyhouse.llm.quality_classifier import (
    fit_quality_model,
    fit_ranker,
    extract_text_features,
)
from tests.llm.corpora import documents, generate_low_quality_text, generate_prose


def test_fit_ranker_matches_gradient_descent_on_same_loss():
    texts = [generate_prose(i, 80) for i in range(30)] + [
        generate_low_quality_text(i) for i in range(20)
    ]
    features = np.array([extract_text_features(text.encode()) for text in texts])
    l2_penalty = 0.5
    winners = np.repeat(np.arange(30), 4)
    losers = 30 + np.arange(120) % 20
    ranker = fit_ranker(features, winners, losers, l2_penalty)
    differences = ranker.basis(features)[winners] - ranker.basis(features)[losers]
    weights = np.zeros(differences.shape[1])
    step_size = 1 / (l2_penalty + np.linalg.norm(differences, 2) ** 2 / 4 / 120)
    for _ in range(3000):
        misrank_probs = 1 / (1 + np.exp(differences @ weights))
        weights -= step_size * (
            l2_penalty * weights - misrank_probs @ differences / len(misrank_probs)
        )
    assert np.abs(ranker.basis(features) @ (ranker.weights - weights)).max() < 1e-3


def test_rejects_gibberish_and_scores_corpus_only_once(spark, corpus_folders):
    docs, labels = (
        queries.read_table(spark, corpus_folders["generated"], name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(
        docs, labels.filter(~queries.held_out()), kept_columns=docs.columns
    )
    rng = random.Random(1)
    scored = model.corpus()
    assert "Python" not in scored._jdf.queryExecution().executedPlan().toString()
    assert sorted(scored.collect()) == sorted(model.apply(docs).collect())
    held_out_rows = scored.filter(queries.held_out()).join(labels, "doc_id").collect()
    assert sum(row.kept == row.quality for row in held_out_rows) >= 0.98 * len(
        held_out_rows
    )
    # Deliberately corrupt documents that the model accepts and was not trained on.
    accepted_texts = [
        row.text for row in scored.filter(queries.held_out()).filter("kept").collect()
    ]
    gibberish = [
        re.sub("[a-z]", lambda _: rng.choice(string.ascii_lowercase), text)
        for text in accepted_texts
    ]
    predictions = model.apply(documents(spark, enumerate([*gibberish, "1234 5678"])))
    assert len(gibberish) > 100 and predictions.filter("kept").count() <= 2


def test_empty_corpus_returns_no_scores(spark, corpus_folders):
    assert queries.quality_scores(spark, corpus_folders["empty"]).isEmpty()
