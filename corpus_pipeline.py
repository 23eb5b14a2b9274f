"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the dataset directory. Every stage except
the last preserves its input columns, and all stages accept an empty DataFrame. The first stage drops null
and empty texts. Identical rows are treated as duplicate documents.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from pitchflow.llm import language, quality, queries, simhash, substrings
from pitchflow.session import build_session
from pitchflow.shipping import create_scratch_dir
from pitchflow.sources.fields import quoted


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short, repetitive or incompressible documents, using thresholds fitted on the full input."""
    return quality.apply_quality_filter(docs, quality.fit_bands(docs))


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labelled documents and drop documents that match no known language.

    A null `lang` only excludes a document from training. Texts that are null or contain no letters are dropped.
    """
    return language.filter_identified(docs, language.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, update `n_chars` and drop documents whose words were all removed.

    All other rows pass through unchanged, including those with null or empty text.
    """
    deduped_df = substrings.remove_repeated_passages(
        docs.select("doc_id", "text", _extra_columns_struct(docs).alias("other"))
    )
    column_overrides = {"doc_id": col("doc_id"), "text": col("text")}
    if "n_chars" in docs.columns:
        column_overrides["n_chars"] = when(
            col("n_removed") > 0, length("text")
        ).otherwise(col("other.n_chars"))
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return filtered_df.select(
        *(
            column_overrides.get(name, col("other")[name]).alias(name)
            for name in docs.columns
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents, returning one row per piece with its ids and position in a sequence."""
    return queries.pack_into_pieces(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the dataset's documents and return the packed pieces.

    Each stage writes Parquet to a new subdirectory of `output_dir`, which the next stage reads back.
    `output_dir` defaults to a shared scratch directory that exists until the application ends.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("dataset", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="the folder below which each stage gets a new one"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    run(spark, args.dataset, args.output)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.output}/{name}").count())


def _extra_columns_struct(docs: DataFrame) -> Column:
    return struct(*(quoted(name) for name in docs.drop("doc_id", "text").columns))


if __name__ == "__main__":
    main()
