"""Tests for the toxicity classifier's accuracy on held-out data. The insults are synthetic."""

from collections import Counter

import pytest

from matchlake.llm import queries
from matchlake.llm.tasks.ftrl import STEM_BYTES, TrainingConfig
from matchlake.llm.toxicity import ToxicityModel
from tests.llm.support import (
    INSULTS,
    assert_extras_untouched,
    documents,
    make_df,
    count_held_out_outcomes,
    insulting,
    edge_case_rows,
    prose,
)


def fit(spark, toxic=insulting, clean=prose, **options):
    rows = [(n, toxic(n, 80) if n % 5 == 0 else clean(n, 80)) for n in range(600)]
    labels = [(n, None, int(n % 5 == 0)) for n in range(600)]
    # Labels with no training signal: null label, null ID, conflicting, and no matching document.
    labels += [(1004, 1, None), (None, 1, 1), (1008, 1, 0), (1008, 1, 1), (5000, 1, 1)]
    docs_df = documents(spark, rows + edge_case_rows(), clashing=True)
    return ToxicityModel.fit(
        docs_df, make_df(spark, "labels", labels, clashing=True), **options
    )


def scores(spark, model, texts):
    scored_df = model.score(documents(spark, list(enumerate(texts)))).orderBy("doc_id")
    return [row.toxicity for row in scored_df.collect()]


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark)


def test_drop_toxic_filters_unseen_toxic_documents(spark, model):
    rows = [
        (n, insulting(n, 120) if n % 2 else prose(n, 120)) for n in range(2000, 2100)
    ]
    rows.append((2101, f"{prose(1, 120_000)} {' '.join(INSULTS[:3]).upper()}!"))
    docs_df = documents(spark, rows)
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(2000, 2100, 2)
    )


def test_learns_word_order_from_skip_grams(spark):
    def make_text_generator(first, second):
        return lambda n, size: insulting(
            n, size, [f"{first} w{n}x{k} {second}" for k in range(3)]
        )

    make_threat = make_text_generator("squash", "you")
    make_harmless = make_text_generator("you", "squash")
    model = fit(spark, make_threat, make_harmless)
    toxic_score, clean_score = scores(
        spark, model, [make_threat(900, 80), make_harmless(901, 80)]
    )
    assert clean_score < 0.7 <= toxic_score


def test_detects_unseen_insult_inflections_by_stem(spark):
    def make_inflected_text(n, size):
        return insulting(n, size, [f"{insult}e{n}" for insult in INSULTS])

    toxic_score, clean_score = scores(
        spark,
        fit(spark, make_inflected_text),
        [make_inflected_text(900, 80), prose(901, 80)],
    )
    assert clean_score < 0.7 <= toxic_score


def test_stronger_l1_keeps_only_insult_and_stem_features(spark, model):
    num_informative_features = len(INSULTS) * (1 + len(STEM_BYTES))
    assert (
        fit(spark, training=TrainingConfig(l1=20)).weights.num_rows
        == num_informative_features + 1
    )
    assert model.weights.num_rows < 2000


def test_score_handles_edge_case_rows(spark, model):
    scored_rows = model.score(
        documents(spark, edge_case_rows(), clashing=True)
    ).collect()
    assert Counter((row.doc_id, row.text) for row in scored_rows) == Counter(
        edge_case_rows()
    )
    assert all(0 < row.toxicity < 0.7 for row in scored_rows)
    assert_extras_untouched(scored_rows)


@pytest.mark.parametrize(
    ("label", "low", "high"), [(None, 0.5, 0.5), (0, 0, 0.2), (1, 0.8, 1)]
)
def test_fit_handles_single_class_or_all_null_labels(spark, label, low, high):
    docs_df = documents(spark, [(n, prose(n, 20)) for n in range(20)] + [(20, None)])
    model = ToxicityModel.fit(
        docs_df, make_df(spark, "labels", [(n, 1, label) for n in range(21)])
    )
    assert all(
        low <= score <= high for score in scores(spark, model, [None, prose(99, 20)])
    )


def test_query_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(row.predicted == (row.score >= 0.7) for row in predictions)
    confusion_matrix = count_held_out_outcomes(
        predictions, sample_dir, "toxic", folds=3, fold=1
    )
    assert confusion_matrix[1, 1] >= 0.7 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
