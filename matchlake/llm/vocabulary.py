"""Load a tokenizer file once on the driver and broadcast it to the tasks that encode documents."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matchlake.llm.columns import text_bytes
from matchlake.llm.tasks.token_ids import Encoder

DEFAULT_FILE = "byte_bpe_50k.json"

EncodingStep = Callable[[Encoder, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Vocabulary:
    """A ``tokenizers`` JSON definition and the end-of-document token id appended to every text.

    ``path`` defaults to the byte-level BPE file in ``TOKENIZER_DIR`` and only needs to exist on the
    driver. No other special tokens are added, and nothing is truncated. A special token that appears
    literally in a text is encoded as that token's id, unless ``special_as_text`` is set.
    """

    def __init__(
        self, end_id: int, path: str | None = None, special_as_text: bool = False
    ) -> None:
        tokenizer_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        )
        self._definition = tokenizer_path.read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._settings = (end_id, _is_plain_byte_level_bpe(config), special_as_text)
        vocab = config["model"]["vocab"]
        token_ids = vocab.values() if isinstance(vocab, dict) else range(len(vocab))
        self.largest_id = max(
            end_id, *token_ids, *(token["id"] for token in config["added_tokens"])
        )

    def apply(
        self, docs: DataFrame, partition_fn: EncodingStep, output_schema: str
    ) -> DataFrame:
        """Call ``partition_fn`` with an encoder and each partition's ``doc_id`` and ``text`` batches."""
        broadcast_definition = docs.sparkSession.sparkContext.broadcast(
            self._definition
        )
        settings = self._settings
        texts_df = docs.select(col("doc_id").cast("bigint"), text_bytes()).toDF(
            "doc_id", "text"
        )
        return texts_df.mapInArrow(
            lambda batches: partition_fn(
                Encoder(broadcast_definition.value, *settings), batches
            ),
            output_schema,
        )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check whether the tokenizer is plain byte-level BPE, which encodes each word independently."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )
