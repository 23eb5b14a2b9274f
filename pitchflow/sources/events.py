"""Parse the event feed: XML files with one `Event` element per logged event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, posexplode, when
from pyspark.sql.types import ArrayType, DataType, StructType

from pitchflow.sources import xml
from pitchflow.sources.event_schema import DETAIL, ENVELOPE
from pitchflow.sources.fields import (
    all_not_null,
    with_string_leaves,
    quoted,
    typed_select_exprs,
    struct_of,
    string_schema,
)
from pitchflow.sources.folders import read_documents

# These columns must be non-null for an event to be stored.
REQUIRED_COLUMNS = ("event_id", "match_id", "event_time")

# Later files take precedence, then later elements within the same file.
VERSION_COLUMNS = ("file_id", "element_no")

_ROW_TAG = "Event"
_DOCUMENT_END_PATTERN = r"</PutDataRequest\s*>|<PutDataRequest[^>]*/>"


def parse_events(files_df: DataFrame, detail_schema: StructType = DETAIL) -> DataFrame:
    """Parse each event into a row with source metadata, a `readable` flag and children cast to `detail_schema`.

    Elements are repartitioned before parsing, so even a single large file is parsed in parallel.
    """
    elements_df = files_df.select(
        "file_id",
        "file_name",
        posexplode(xml.elements(col("xml_text"), _ROW_TAG)).alias("element_no", "text"),
    ).repartition(*VERSION_COLUMNS)
    raw_schema = StructType(
        [*string_schema(ENVELOPE), *with_string_leaves(detail_schema)]
    )
    detail_col = expr(
        f"struct({', '.join(quoted('event', child) for child in detail_schema.names)})"
    )
    return (
        elements_df.withColumn("event", xml.parse_element(col("text"), raw_schema))
        .withColumns(
            {
                "detail": detail_col.try_cast(detail_schema),
                "readable": xml.is_well_formed(col("event")),
            }
        )
        .selectExpr(
            *typed_select_exprs(ENVELOPE, "event"),
            "detail",
            "file_name",
            *VERSION_COLUMNS,
            "readable",
        )
    )


def validate_events(parsed_df: DataFrame) -> DataFrame:
    """Replace `readable` with a `problem` column holding the rejection reason, or null for valid events."""
    problem = when(~col("readable"), "unreadable event").when(
        ~all_not_null(REQUIRED_COLUMNS), "incomplete event"
    )
    return parsed_df.withColumn("problem", problem).drop("readable")


def find_truncated_files(files_df: DataFrame) -> DataFrame:
    """Return files whose root element is not closed, including empty files."""
    is_complete = coalesce(col("xml_text").rlike(_DOCUMENT_END_PATTERN), lit(False))
    return files_df.filter(~is_complete).select("file_id", "file_name")


def discover_fields(files_df: DataFrame) -> StructType:
    """Infer a schema covering all event attributes and child elements, with every leaf typed as a string."""
    return xml.discover_fields(files_df, _ROW_TAG)


def evolve_detail_schema(
    inferred_schema: StructType, stored_schema: StructType | None = None
) -> StructType:
    """Extend the declared `detail` schema with new fields inferred by `discover_fields`.

    If `stored_schema` is given, only add fields to it, so that existing files remain readable.
    """
    inferred_detail = StructType(
        [field for field in inferred_schema if not field.name.startswith("_")]
    )
    return _merge_types(
        stored_schema or DETAIL, inferred_detail, keep_leaves=stored_schema is not None
    )


def filter_well_formed_events(parsed_df: DataFrame) -> DataFrame:
    """Keep well-formed events and drop the source metadata columns."""
    return parsed_df.filter("readable").select(
        *(field.column for field in ENVELOPE), "detail"
    )


def read_events(
    spark: SparkSession, input_dir: str, detail_schema: StructType | None = None
) -> DataFrame:
    """Read events from a directory of XML files. Pass `detail_schema` to skip the schema inference scan."""
    files_df = read_documents(spark, input_dir)
    return filter_well_formed_events(
        parse_events(
            files_df, detail_schema or evolve_detail_schema(discover_fields(files_df))
        )
    )


def _merge_types(
    base_type: DataType, new_type: DataType, keep_leaves: bool
) -> DataType:
    if isinstance(base_type, ArrayType):
        return ArrayType(
            _merge_types(
                base_type.elementType,
                getattr(new_type, "elementType", new_type),
                keep_leaves,
            )
        )
    if not isinstance(new_type, StructType):
        return base_type
    if not isinstance(base_type, StructType):
        return base_type if keep_leaves else new_type
    fields = {field.name: field.dataType for field in base_type}
    for field in new_type:
        fields[field.name] = _merge_types(
            fields.get(field.name, field.dataType), field.dataType, keep_leaves
        )
    return struct_of(**fields)
