"""Parse formatted examples and compute digests to detect data lost or altered by formatting."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    concat_ws,
    length,
    lit,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pitchflow.llm.chat import DEFAULT_TEMPLATE, ChatTemplate, extract_trainable_text
from pitchflow.llm.tasks import map_batches

_BATCH_ROWS = 1_000
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_examples": pa.int64(),
    }
)


def digest_conversations(
    examples_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute one digest row per conversation, using only the formatted texts and masks from `expand_examples`.

    `n_turns` and `turns_sha256` (over role, newline, text, newline per turn) come from the final example, so
    the input must be built with `keep_unanswered=True`. `loss_chars` and `loss_sha256` cover the trainable
    text of all `n_examples` examples in order, and `formatted_chars` is the total length of those examples.
    Hashes are updated incrementally, one part at a time.
    """
    examples_df = examples_df.withColumns(
        {
            "conv_id": col("conv_id").cast("long"),
            "ends_example": col("part_no") + 1 == col("n_parts"),
        }
    )
    needs_hashing = col("is_final") | col("ends_example")
    parsed_df = examples_df.where(needs_hashing).withColumn(
        "turns", when(col("is_final"), template.parse(col("text")))
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    hash_input_df = parsed_df.select(
        "conv_id",
        "n_turns",
        "part_no",
        "ends_example",
        array_size("turns").alias("turns_read"),
        concat_ws("", lines).alias("transcript"),
        extract_trainable_text(template).alias("trainable"),
        length("text").alias("length"),
    )
    # The remaining parts grow quadratically with conversation length, so pre-aggregate them before repartitioning.
    context_lengths_df = (
        examples_df.where(~needs_hashing)
        .groupBy("conv_id")
        .agg(F.sum(length("text")).alias("length"))
    )
    sorted_df = (
        hash_input_df.unionByName(context_lengths_df, allowMissingColumns=True)
        .fillna(
            {"ends_example": False, "turns_read": 0, "transcript": "", "trainable": ""}
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "n_turns", "part_no")
    )
    return map_batches(
        sorted_df, _digest_batches, from_arrow_schema(_DIGEST_SCHEMA).toDDL()
    )


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(rows, _DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "n_examples": 0}
    for part in parts:
        turns_hash.update(part["transcript"].encode())
        loss_hash.update(part["trainable"].encode())
        counts["n_turns"] += part["turns_read"]
        counts["loss_chars"] += len(part["trainable"])
        counts["formatted_chars"] += part["length"]
        counts["n_examples"] += part["ends_example"]
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
