"""Small corpora for the tests. All texts are synthetic."""

import os
import random
import zlib
from collections import Counter
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from matchlake.llm.vocabulary import DEFAULT_FILE

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
}

# Names that collide with the operators' internal columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "_doc",
        "start",
        "end",
        "bytes",
        "spans",
        "_spans",
        "_hits",
        "rank",
        "label",
        "draw",
    ),
    *(
        "host",
        "_host",
        "tie",
        "part",
        "ids",
        "length",
        "words",
        "row",
        "a.b",
        "back`tick",
    ),
)

INSULTS = ("zorkface", "blimpwit", "gnarfhead", "snoodbag", "quaxling")

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ter",
    "sun",
    "ba",
    "ré",
    "vo",
    "in",
    "dor",
    "ße",
    "pla",
    "u",
)
_STOP_WORDS = ("the", "of", "and", "a", "to", "in")


def prose(seed, n_words):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    parts = []
    is_sentence_start = True
    for _ in range(n_words):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.25 else synthetic_word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = separator.startswith(".")
    return "".join(parts).rstrip()


def junk(seed, n_words):
    """Generate low-quality text: a menu, symbol noise, all caps, or repeated words."""
    words = prose(seed, n_words).split()
    variants = [
        " | ".join(words),
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word} {word} {word}" for word in words),
    ]
    return variants[seed % 4]


def insulting(seed, n_words, insults=INSULTS):
    """Generate prose with three synthetic insults inserted at random positions."""
    rng = random.Random(seed)
    words = prose(seed, n_words).split(" ")
    for position in sorted(rng.sample(range(len(words)), 3), reverse=True):
        words.insert(position, rng.choice(insults))
    return " ".join(words)


def edge_case_rows():
    """Return rows with null, empty, blank, very long or duplicate text, or null or duplicate IDs."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\x0b\x0c "),
        (1004, "one"),
        (1005, "İstanbul K ÀB 日本語 🙂🙂 \x00\x1f\x85 é\n\n\nx\nx"),
        (1006, prose("long", 120_000)),
        (1007, "z" * 70_000),
        (1008, prose("copy", 150)),
        (1009, prose("copy", 150)),
        (1010, prose("twice", 150)),
        (1010, prose("twice", 150)),
        (1011, prose("left", 90)),
        (1011, prose("right", 90)),
        (None, prose("nameless", 90)),
        (None, None),
        (-(1 << 62), prose("negative", 30)),
    ]


def table(name, rows):
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, table_name, rows, clashing=False):
    arrow_table = table(table_name, rows)
    for column in CONFLICTING_COLUMNS if clashing else ():
        arrow_table = arrow_table.append_column(
            column, pa.array(["extra"] * len(rows), pa.string())
        )
    return spark.createDataFrame(arrow_table).repartition(3)


def documents(spark, rows, clashing=False):
    return make_df(spark, "documents", rows, clashing)


def write_corpus(corpus_dir, **rows_by_table):
    """Write all corpus tables as Parquet; omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            table(table_name, rows_by_table.get(table_name, [])),
            f"{corpus_dir}/{table_name}.parquet",
        )
    return str(corpus_dir)


def read_rows(corpus_dir, table_name, *columns):
    rows = pq.read_table(
        f"{corpus_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_extras_untouched(rows):
    assert rows and all(
        row[column] == "extra" for row in rows for column in CONFLICTING_COLUMNS
    )


@cache
def plain_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


def encode_with_end_token(text, end_id):
    return [*plain_tokenizer().encode(text or "", add_special_tokens=False).ids, end_id]


def count_held_out_outcomes(predictions, corpus_dir, label_col, folds, fold):
    """Assert that the fold is held out and count (label, prediction) pairs in its labelled rows."""
    labels = dict(read_rows(corpus_dir, "labels", "doc_id", label_col))
    assert len(predictions) == len(read_rows(corpus_dir, "documents", "doc_id"))
    for row in predictions:
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold)
    held_out_rows = (
        row for row in predictions if row.held_out and row.doc_id in labels
    )
    return Counter((labels[row.doc_id], row.predicted) for row in held_out_rows)
