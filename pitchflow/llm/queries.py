"""Queries that apply each operator to a full table in a dataset directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
    when,
)

from pitchflow.llm import (
    language,
    likelihood,
    neighbours,
    packing,
    quality,
    simhash,
    substrings,
    subwords,
    warc,
)
from pitchflow.llm.token_ids import TokenEncoder
from pitchflow.llm.vocabulary import Vocabulary
from pitchflow.llm.warc_format import REVISIT
from pitchflow.shipping import create_scratch_dir
from pitchflow.sources.dataset import Dataset

# File names relative to TOKENIZER_DIR.
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table without enforcing a schema."""
    return spark.read.parquet(Dataset(spark, data_dir).path(table_name))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 100 = 0"), k=10
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, the decoded text, and whether the round trip is lossless."""
    encoded = subwords.round_trip(
        read_table(spark, data_dir, "documents"), Vocabulary.load(spark, PIECE_MODEL)
    )
    return encoded.selectExpr(
        "doc_id",
        "piece_ids",
        "bigint(array_size(piece_ids)) AS n_pieces",
        "decoded",
        "lossless",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read the records back."""
    archive_dir = f"{create_scratch_dir(spark)}/archives"
    chunks = warc.chunk_records(
        warc.build_page_records(read_table(spark, data_dir, "pages"))
    )
    warc.write_archives(warc.mark_revisits(chunks), archive_dir)
    digest = when(col("record_type") == REVISIT, col("payload_digest")).otherwise(
        col("digest")
    )
    return (
        warc.read_archives(spark, archive_dir)
        .filter("is_last")
        .select(
            warc.parse_page_id("record_id").alias("page_id"),
            "payload_bytes",
            digest.alias("payload_digest"),
            "record_type",
            warc.parse_page_id("refers_to").alias("refers_to"),
            (col("chunk_no") + 1).alias("n_chunks"),
            "intact",
        )
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under the lattice and baseline models, holding out one of seven folds."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(2, of=7).alias("held_out"), "text"
    )
    word_counts = likelihood.count_words(docs.filter("NOT held_out"))
    piece_probabilities = likelihood.fit_piece_probabilities(
        word_counts, Vocabulary.load(spark, PIECE_MODEL)
    )
    return likelihood.score_documents(docs, word_counts, piece_probabilities)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the pieces with a checksum of their token ids."""
    return pack_into_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def pack_into_pieces(docs: DataFrame) -> DataFrame:
    """Pack `docs` and return the same columns as `packed_pieces`, plus each piece's `ids`."""
    sequences = packing.pack_documents(
        docs, TokenEncoder.load(docs.sparkSession, PACKING_TOKENIZER)
    )
    return packing.explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of three folds from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    predictions = language.identify_language(
        docs, language.train(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "lang_family")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count metrics, compression ratio, and whether it passes the quality rules."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    docs = read_table(spark, data_dir, "documents")
    assessed = quality.assess_quality(docs, quality.fit_bands(docs))
    return assessed.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "rejection",
        "compression_ratio",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated passages and a digest of the remaining words."""
    cleaned = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, where `of` is the number of folds. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
