"""Tests for the additive quality model, evaluated by held-out accuracy."""

from collections import Counter

import numpy as np
import pytest

from matchlake.llm import queries
from matchlake.llm.quality_model import QualityModel
from matchlake.llm.tasks.additive_model import AdditiveModel
from tests.llm.support import (
    assert_extras_untouched,
    documents,
    make_df,
    count_held_out_outcomes,
    junk,
    edge_case_rows,
    prose,
)


def make_corpus(doc_ids):
    return [(n, (junk if n % 5 == 0 else prose)(n, 40 + n % 200)) for n in doc_ids]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 > 0)) for n in range(1000)] + [
        (1001, 0),
        (1004, None),
        (None, 1),
    ]
    docs = documents(spark, make_corpus(range(1000)) + edge_case_rows(), clashing=True)
    return QualityModel.fit(
        docs, make_df(spark, "labels", labels, clashing=True), max_rows=800
    )


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def compute_accuracy(model):
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    main_effects_model, pairwise_model = (
        AdditiveModel.fit(features[:3000], labels[:3000], n_pairs=n) for n in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        compute_accuracy(main_effects_model)
        < 0.6
        < 0.97
        < compute_accuracy(pairwise_model)
    )


def test_classifies_unseen_documents_correctly(spark, model):
    actual = model.score(documents(spark, make_corpus(range(2000, 2200)))).collect()
    assert all((row.quality >= 0.3) == (row.doc_id % 5 > 0) for row in actual)


def test_tables_expose_learned_log_odds_per_bin(model):
    (bin_edges,), log_odds = model.tables()[("symbols_per_word",)]
    assert len(log_odds) == len(bin_edges) + 1
    assert log_odds[0] > 0 > log_odds[-1]


def test_scores_edge_case_rows(spark, model):
    actual = model.score(documents(spark, edge_case_rows(), clashing=True)).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        edge_case_rows()
    )
    assert all(0 <= row.quality <= 1 for row in actual)
    assert len({row.quality for row in actual if not row.text}) == 1
    assert_extras_untouched(actual)


@pytest.mark.parametrize(("label", "score"), [(None, 0.5), (0, 0.1), (1, 0.9)])
def test_score_is_constant_with_single_class_or_missing_labels(spark, label, score):
    docs = documents(spark, make_corpus(range(8)))
    model = QualityModel.fit(
        docs, make_df(spark, "labels", [(n, label) for n in range(8)])
    )
    assert [row.quality for row in model.score(docs).collect()] == pytest.approx(
        [score] * 8
    )


def test_query_is_accurate_on_held_out_sample_documents(spark, sample_dir):
    predictions = queries.quality_scores(spark, sample_dir).collect()
    assert all(row.predicted == (row.score >= 0.3) for row in predictions)
    confusion_matrix = count_held_out_outcomes(
        predictions, sample_dir, "quality", folds=5, fold=0
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        >= 0.97 * confusion_matrix.total()
    )
