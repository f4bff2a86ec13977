"""Detect licence notices with a positional index of their rarest words, using only built-in functions.

The first pass counts the documents containing each licence word to compute its inverse document
frequency (IDF) weight. The index maps the highest-IDF words of each template to their offsets in
it. The second pass looks up each document's words without a shuffle. Each matching posting yields
a candidate start position for its template. The template's other postings are then intersected
with the document by relative position, and its key phrases are verified at that position.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    forall,
    from_json,
    greatest,
    lit,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from matchlake.llm.columns import add_fields, bind
from matchlake.llm.licence_templates import BASE_PHRASES, TEMPLATES, LicenceTemplate

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TEMPLATES_SCHEMA = """array<struct<label: string, key_phrases: array<string>,
                             postings: array<struct<word: string, offset: int, share: double>>>>"""
_RARE_WORDS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
_PHRASES_SCHEMA = "array<struct<label: string, words: array<string>>>"


def with_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
    min_score: float = 0.75,
    slack: int = 4,
) -> DataFrame:
    """Add columns describing the licence notices detected in each ``text``.

    A template matches if all its key phrases, and at least ``min_score`` of its IDF weight, occur
    within ``slack`` words of their expected positions. A base phrase matches wherever its words
    occur consecutively.

    Adds ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (the number of base phrase
    matches, and the start positions of the first and last, or null); the sorted arrays
    ``base_labels`` and ``labels`` (which also includes template labels); and ``score``, the matched
    weight of the best matching template, or 0.

    A null or empty text has no words and no labels. Duplicate rows get the same result, and only
    the ``text`` column is read.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    index = _TemplateIndex(templates, compute_idf(docs, vocabulary), min_score, slack)
    phrases = [
        {"label": label, "words": _tokenize(text)}
        for text, label in base_phrases.items()
    ]
    trigger_words = sorted(
        {*index.rare_words, *(phrase["words"][0] for phrase in phrases)}
    )

    def scan(words: Column) -> Column:
        positions = array_compact(
            transform(words, lambda word, i: when(word.isin(trigger_words), i))
        )
        results = bind(
            positions,
            lambda pos: struct(
                _find_phrase_positions(
                    words, pos, _nested_literal(phrases, _PHRASES_SCHEMA)
                ).alias("base"),
                index.matches(words, pos).alias("matches"),
            ),
        )
        return bind(
            results,
            lambda result: _build_report(words, result["base"], result["matches"]),
        )

    return add_fields(docs, bind(_tokenize_text_column(), scan))


def compute_idf(docs: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute each word's smoothed IDF over all documents, collecting one count per word."""
    doc_words = array_distinct(
        F.filter(_tokenize_text_column(), lambda word: word.isin(*vocabulary))
    )
    # Append an empty-string sentinel to every document to get the document count in the same pass.
    words = docs.select(explode(array_append(doc_words, "")).alias("word"))
    counts = defaultdict(int, words.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + counts[""]) / (1 + counts[word])) for word in vocabulary
    }


class _TemplateIndex:
    """Weighted template postings, with an inverted index of each template's rarest words."""

    def __init__(
        self,
        templates: Sequence[LicenceTemplate],
        idf: Mapping[str, float],
        min_score: float,
        slack: int,
    ) -> None:
        self._min_score, self._slack = min_score, slack
        self._templates = [
            _build_weighted_template(template, idf) for template in templates
        ]
        self.rare_words = defaultdict(list)
        for template_id, template in enumerate(self._templates):
            # Index words until the remaining weight cannot reach min_score, so no match is missed.
            remaining_weight = 1.0
            for posting in sorted(
                template["postings"], key=lambda posting: -posting["share"]
            ):
                if round(remaining_weight, 6) < min_score:
                    break
                entry = {"template": template_id, "offset": posting["offset"]}
                self.rare_words[posting["word"]].append(entry)
                remaining_weight -= posting["share"]

    def matches(self, words: Column, positions: Column) -> Column:
        """Look up the words at ``positions`` and return each match's ``label`` and ``score``."""
        rare_words = _nested_literal(self.rare_words, _RARE_WORDS_SCHEMA)
        templates = _nested_literal(self._templates, _TEMPLATES_SCHEMA)

        def get_candidates(pos: Column) -> Column:
            """Pack each start and template id into a bigint, so ``array_distinct`` takes linear time."""
            return transform(
                try_element_at(rare_words, words[pos]),
                lambda hit: shiftleft((pos - hit["offset"]).cast("bigint"), 32)
                + hit["template"],
            )

        def match_candidate(candidate: Column) -> Column:
            template = templates[candidate.bitwiseAND(0xFFFFFFFF).cast("int")]
            return self._match(words, template, shiftright(candidate, 32).cast("int"))

        candidates = array_distinct(
            flatten(array_compact(transform(positions, get_candidates)))
        )
        return array_compact(transform(candidates, match_candidate))

    def _match(self, words: Column, template: Column, start: Column) -> Column:
        def slice_with_slack(pos: Column, length: Column | int) -> Column:
            low = greatest(pos - self._slack, lit(0))
            high = pos + length + self._slack
            return F.slice(words, low + 1, greatest(high - low, lit(0)))

        def add_weight(acc: Column, posting: Column) -> Column:
            is_present = array_contains(
                slice_with_slack(start + posting["offset"], 1), posting["word"]
            )
            return acc + when(is_present, posting["share"]).otherwise(0.0)

        def verify_match(score: Column) -> Column:
            region = array_join(
                slice_with_slack(start, size(template["postings"])), " "
            )
            padded = concat(lit(" "), region, lit(" "))
            has_phrases = forall(
                template["key_phrases"], lambda phrase: padded.contains(phrase)
            )
            match = struct(template["label"].alias("label"), score.alias("score"))
            return when((score >= self._min_score) & has_phrases, match)

        return bind(
            F.round(aggregate(template["postings"], lit(0.0), add_weight), 6),
            verify_match,
        )


def _build_weighted_template(
    template: LicenceTemplate, idf: Mapping[str, float]
) -> dict:
    words = _tokenize(template.text)
    total_idf = sum(idf[word] for word in words)
    return {
        "label": template.label,
        "key_phrases": [
            f" {' '.join(_tokenize(phrase))} " for phrase in template.key_phrases
        ],
        "postings": [
            {"word": word, "offset": offset, "share": idf[word] / total_idf}
            for offset, word in enumerate(words)
        ],
    }


def _find_phrase_positions(words: Column, positions: Column, phrases: Column) -> Column:
    def find_phrases_at(pos: Column) -> Column:
        def is_match(phrase: Column) -> Column:
            return F.slice(words, pos + 1, size(phrase["words"])) == phrase["words"]

        return transform(
            F.filter(phrases, is_match),
            lambda phrase: struct(
                pos.cast("bigint").alias("at"), phrase["label"].alias("label")
            ),
        )

    return flatten(transform(positions, find_phrases_at))


def _build_report(
    words: Column, base_matches: Column, template_matches: Column
) -> Column:
    return struct(
        size(words).cast("bigint").alias("n_words"),
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["at"]).alias("first_word"),
        array_max(base_matches["at"]).alias("last_word"),
        sort_array(array_distinct(base_matches["label"])).alias("base_labels"),
        sort_array(array_union(base_matches["label"], template_matches["label"])).alias(
            "labels"
        ),
        coalesce(array_max(template_matches["score"]), lit(0.0)).alias("score"),
    )


def _tokenize_text_column() -> Column:
    text = coalesce(col("text").cast("string"), lit(""))
    lowercased = translate(text, ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _tokenize(text: str) -> list[str]:
    """Tokenize a template or phrase using the same rules as for documents."""
    return re.findall(
        _WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _nested_literal(value: object, ddl: str) -> Column:
    """Build a nested literal from JSON, which the optimizer parses only once."""
    return from_json(lit(json.dumps(value)), ddl)
