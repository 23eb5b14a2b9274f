"""Encode texts as token ids using a `tokenizers` JSON file."""

import json
import os
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pitchflow.llm.arrays import to_list_array, counts_to_offsets, flatten_lists
from pitchflow.llm.tasks import iter_slices
from pitchflow.llm.vocabulary import read_tokenizer_file
from pitchflow.llm.words import WordCache, Words

_BATCH_BYTES = 64 * 1024
_PROBE_TEXT = " It's 12\t3,  o 'clock\r\nin\x0bΟΔΟΣ \u0301e\x0c. . <b >\n"


class TokenEncoder:
    """Encodes batches of texts within a task, without truncation or added special tokens.

    If the tokenizer discards whitespace and encodes words independently, each distinct word is encoded
    once and cached, which is many times faster. Otherwise, the full texts are passed to the tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = json.dumps(
            json.loads(tokenizer_json) | {"truncation": None, "padding": None}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TokenEncoder":
        """Load an encoder from a tokenizer JSON file."""
        return cls(read_tokenizer_file(spark, path).decode())

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null texts yield an empty list."""
        if self._ids_of_words is None:
            return self._encode(texts.fill_null(""))
        words = Words(texts)
        codes, distinct_words = words.encoded()
        ids, counts = flatten_lists(self._ids_of_words(distinct_words).take(codes))
        return to_list_array(ids, counts_to_offsets(counts)[words.offsets])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so tokenizer threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _ids_of_words(self) -> WordCache | None:
        full_text_ids, per_word_ids = (
            self._encode(pa.array(texts)).flatten()
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        return WordCache(self._encode) if full_text_ids == per_word_ids else None

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = []
        for row_slice in iter_slices(texts, _BATCH_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[row_slice].to_numpy(False), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            chunks.append(
                to_list_array(
                    np.fromiter(chain.from_iterable(ids), np.int32),
                    counts_to_offsets(list(map(len, ids))),
                )
            )
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()
