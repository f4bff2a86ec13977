"""Tests for licence detection: base phrases against a naive search, templates on synthetic notices."""

import re
from collections import Counter

from matchlake.llm import queries
from matchlake.llm.licence_templates import BASE_PHRASES, TEMPLATES, LicenceTemplate
from matchlake.llm.licences import compute_idf, with_licences
from tests.llm.support import (
    assert_extras_untouched,
    documents,
    edge_case_rows,
    prose,
    read_rows,
)

MIT_GRANT = next(
    template.text
    for template in TEMPLATES
    if template.text.startswith("Permission is hereby")
)


def compute_reference_match_stats(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in (
            (phrase.split(), label) for phrase, label in BASE_PHRASES.items()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def scan(spark, texts, **options):
    rows = with_licences(documents(spark, list(enumerate(texts))), **options).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def test_base_phrases_match_reference_on_edge_cases(spark):
    phrases = ["CC cc_BY, cc\nby", "by cc", "ALL RİGHTS RESERVED", "general public"]
    rows = [*edge_case_rows(), *enumerate(phrases), (9, "cc by " * 20_000)]
    actual = with_licences(documents(spark, rows, clashing=True)).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        base_stats = (
            row.n_words,
            row.n_base,
            row.first_word,
            row.last_word,
            row.base_labels,
        )
        assert base_stats == compute_reference_match_stats(row.text)
        assert (row.labels, row.score) == (row.base_labels, 0)
    assert_extras_untouched(actual)


def test_detects_each_template_in_prose_without_matching_others(spark):
    texts = [
        f"{prose(n, n % 5)} {t.text} {prose(-n, n % 7)}"
        for n, t in enumerate(TEMPLATES)
    ]
    for row, template in zip(scan(spark, texts), TEMPLATES, strict=True):
        assert set(row.labels) == {template.label, *row.base_labels}
        assert row.score == 1


def test_fuzzy_match_allows_rewording_but_requires_key_phrases_and_order(spark):
    reworded = MIT_GRANT.replace("any person", "any real or legal person").replace(
        "files", "data"
    )
    missing_key_phrase = MIT_GRANT.replace("free of charge", "at a charge")
    reordered = ", ".join(reversed(MIT_GRANT.split(", ")))
    two_notices = f"{MIT_GRANT}. {prose(1, 500)} CC BY-SA 4.0"
    actual = scan(spark, [reworded, missing_key_phrase, reordered, two_notices])
    assert [row.labels for row in actual] == [
        ["mit"],
        [],
        [],
        ["cc-by", "cc-by-sa-4.0", "mit"],
    ]
    assert 0.75 <= actual[0].score < 1


def test_template_matches_when_rarest_word_is_missing(spark):
    template = LicenceTemplate(
        "own", "you may share this work if you name zebra press", ("may share",)
    )
    actual = scan(
        spark, ["you may share this work if you name our press"], templates=[template]
    )
    assert actual[0].labels == ["own"]


def test_rarer_words_have_higher_idf(spark):
    docs = documents(spark, [(1, "a a a b"), (2, "A"), (3, None)])
    idf = compute_idf(docs, ["a", "b", "c"])
    assert 1 < idf["a"] < idf["b"] < idf["c"]


def test_query_matches_reference_on_sample_without_python_udfs(spark, sample_dir):
    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    result_df = queries.licence_scan(spark, sample_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|RDD", plan)
    actual = result_df.collect()
    assert len(actual) == len(texts)
    for row in actual:
        *stats, labels = compute_reference_match_stats(texts[row.doc_id])
        assert tuple(row)[1:6] == (*stats, ",".join(labels))
        assert ("mit" in row.labels.split(",")) == (
            "under the MIT License" in texts[row.doc_id]
        )
