"""Column completeness and field coverage checks."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, when

from pitchflow.functions.rounding import percentage
from pitchflow.operators.events import get_detail_leaf_types, to_flat_column_name
from pitchflow.sources.fields import quoted
from pitchflow.sources.tracking import COLUMN_OF_FIELD, count_fields


def audit_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the null count and percentage for each column in a single pass."""
    counts = _count_non_nulls(
        df, {column: quoted(column) for column in columns or df.columns}
    )
    null_count = col("rows") - col("filled")
    status = (
        when(null_count == 0, "clean")
        .when(col("filled") == 0, "all null")
        .otherwise("has nulls")
    )
    return counts.select(
        col("name").alias("column_name"),
        null_count.alias("n_null"),
        percentage(null_count, col("rows"), 2).alias("null_pct"),
        status.alias("status"),
    )


def check_field_coverage(events: DataFrame, flat_events: DataFrame) -> DataFrame:
    """Compare non-null counts between each nested event field and its column in `flat_events`."""
    paths = {".".join(path): path for path in get_detail_leaf_types(events)}
    flat_columns = {
        name: to_flat_column_name(path)
        for name, path in paths.items()
        if to_flat_column_name(path) in flat_events.columns
    }
    source_counts = _count_non_nulls(
        events, {name: quoted("detail", *path) for name, path in paths.items()}
    )
    flat_counts = _count_non_nulls(
        flat_events, {name: quoted(column) for name, column in flat_columns.items()}
    )
    target_counts = flat_counts.select(
        "name",
        get(_string_array_literal(flat_columns.values()), "index").alias("flat_column"),
        col("filled").alias("n_flat"),
    )
    return source_counts.join(target_counts, "name", "left").selectExpr(
        "name AS field_path",
        "flat_column",
        "filled AS n_source",
        "zeroifnull(n_flat) AS n_flat",
        "n_flat <=> filled AS captured",
    )


def tracking_field_coverage(lines: DataFrame, positions: DataFrame) -> DataFrame:
    """Compare value counts between the tracking `lines` and `positions` for each observed or expected field.

    `status` is `captured` if the counts match, `lossy` if they differ, `absent` if the source has no values, and
    `unmapped` if the field has no target column. A renamed field appears twice, as `absent` and as `unmapped`.
    """
    target_exprs = {
        path: quoted(name) if name in positions.columns else "NULL"
        for path, name in COLUMN_OF_FIELD.items()
    }
    target_counts = _count_non_nulls(positions, target_exprs).select(
        col("name").alias("field_path"),
        get(_string_array_literal(COLUMN_OF_FIELD.values()), "index").alias(
            "flat_column"
        ),
        col("filled").alias("n_flat"),
    )
    counts = target_counts.join(count_fields(lines), "field_path", "full").fillna(0)
    return counts.selectExpr(
        "field_path",
        "flat_column",
        "n_source",
        "n_flat",
        """CASE WHEN flat_column IS NULL THEN 'unmapped' WHEN n_source = 0 THEN 'absent'
            WHEN n_source = n_flat THEN 'captured' ELSE 'lossy' END AS status""",
    )


def _count_non_nulls(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Return one row per SQL expression, with its `name`, total row count (`rows`) and non-null count (`filled`)."""
    counts_sql = ", ".join(
        f"count({expression})" for expression in expressions.values()
    )
    totals = df.selectExpr(
        "count(*) AS rows", f"CAST(array({counts_sql}) AS array<bigint>) AS counts"
    )
    return totals.selectExpr(
        "rows", "posexplode(counts) AS (index, filled)"
    ).withColumn("name", get(_string_array_literal(expressions), "index"))


def _string_array_literal(values: Iterable[str]) -> Column:
    return lit(list(values)).cast("array<string>")
