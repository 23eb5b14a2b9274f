"""Read directories of raw feed files as text rows, and export archive tables back to files.

Later deliveries supersede earlier ones. Within a directory, delivery order is the natural sort order of
the file names, so `match_v10.xml` comes after `match_v2.xml`. Readers expose this order as `line_id` or
`file_id`: sort keys that are ordered and used like the numeric IDs of an archive table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    substring_index,
)

_NAMES_PER_TASK = 5_000
_NUMBER_WIDTH = 20
_ROW_INDEX_MASK = 2**33 - 1
_TASKS_PER_CORE = 4


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of JSONL files as `line_id`, `file_name` and `json_text`. Large files are split."""
    # A task reads fewer lines than a split has bytes, so the position increases monotonically across a file's splits.
    position = col(
        "_metadata.file_block_start"
    ) + monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return spark.read.text(input_dir).select(
        struct(
            _natural_sort_key("_metadata.file_name").alias("file"),
            position.alias("position"),
        ).alias("line_id"),
        "_metadata.file_name",
        col("value").alias("json_text"),
    )


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of UTF-8 XML files, including empty ones, as `file_id`, `file_name` and `xml_text`."""
    source_df = spark.read.text(input_dir, wholetext=True)
    # Spark counts each file as at least 4 MB, so without coalescing, downstream tasks would get only a few documents.
    num_partitions = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    documents_df = source_df.selectExpr(
        "_metadata.file_name", "value AS xml_text"
    ).coalesce(num_partitions)
    # Spark lists empty files but returns no rows for them. `binaryFile` reads no data unless `content` is selected.
    non_empty_df = (
        spark.read.format("binaryFile")
        .load(input_dir)
        .select("_metadata.file_name")
        .coalesce(num_partitions)
    )
    empty_files_df = (
        _list_source_files(source_df)
        .exceptAll(non_empty_df)
        .withColumn("xml_text", lit(""))
    )
    return documents_df.union(empty_files_df).select(
        _natural_sort_key("file_name").alias("file_id"), "*"
    )


def export_lines(archive_df: DataFrame, output_dir: str) -> str:
    """Write archived tracking lines to a new directory of JSONL files, preserving their order."""
    archive_df.orderBy("line_id").select("json_text").write.text(output_dir)
    return output_dir


def export_documents(archive_df: DataFrame, output_dir: str) -> str:
    """Write archived XML documents to a new directory, one file per document, preserving their order."""
    archive_df.orderBy("file_id").select("xml_text").write.option(
        "maxRecordsPerFile", 1
    ).text(output_dir)
    return output_dir


def _list_source_files(source_df: DataFrame) -> DataFrame:
    """Return the `file_name` of every input file of `source_df`. The file list stays in the JVM."""
    spark = source_df.sparkSession
    paths = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        source_df._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    paths_rdd = spark._jsc.sc().parallelize(
        paths, paths.length() // _NAMES_PER_TASK + 1, string_encoder.clsTag()
    )
    paths_ds = spark._jsparkSession.createDataset(paths_rdd, string_encoder)
    return DataFrame(paths_ds.toDF(), spark).select(
        substring_index("value", "/", -1).alias("file_name")
    )


def _natural_sort_key(column: str) -> Column:
    """Build a natural sort key by zero-padding every number in `column` to a fixed width."""
    padded = regexp_replace(column, r"\d+", "0" * _NUMBER_WIDTH + "$0")
    return regexp_replace(padded, rf"0+(\d{{{_NUMBER_WIDTH},}})", "$1")
