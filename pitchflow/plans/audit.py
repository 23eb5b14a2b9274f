"""Run the tracking data quality checks and aggregate their findings per match."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from pitchflow.config import DEFAULT, Config
from pitchflow.operators.directions import attack_directions
from pitchflow.plans import tables
from pitchflow.quality import layers, tracking
from pitchflow.sources.warehouse import TableError, Warehouse


def audit_layers(warehouse: Warehouse, config: Config = DEFAULT) -> None:
    """Validate the stored positions and layers, and write the number of findings per check and match.

    Source data issues are expected and are only recorded. An inconsistency between a layer and its
    upstream layer is `fatal`: the job raises `TableError` after writing the findings.
    """
    positions, matches, bronze, silver, stages = map(
        warehouse.read,
        (tables.POSITIONS, tables.MATCHES, tables.BRONZE, tables.SILVER, tables.STAGES),
    )
    directions = attack_directions(positions, matches, config)
    source_checks = {
        "no match sheet": positions.select("match_id")
        .distinct()
        .join(matches, "match_id", "left_anti"),
        "repeated position": tracking.find_duplicate_keys(positions),
        "team keeps its end": tracking.check_side_switch(
            directions, matches, config
        ).filter("NOT switched"),
        "odd half boundary": tracking.check_half_boundaries(positions, config).filter(
            "NOT has_first_start OR NOT has_second_start OR n_leaks > 0"
        ),
        "gap in the frames": tracking.find_frame_gaps(bronze, config),
        "incomplete frame": layers.rows_per_frame_check(layers.rows_per_frame(silver)),
    }
    layer_checks = {
        "rows unaccounted for": layers.row_reconciliation(
            positions, bronze, silver
        ).filter("NOT balanced"),
        "broken stages": layers.broken_halves(stages),
    }
    labelled_violations = (
        violations.select(
            lit(check_name).alias("check"),
            lit(check_name in layer_checks).alias("fatal"),
            "match_id",
        )
        for check_name, violations in (source_checks | layer_checks).items()
    )
    findings = reduce(DataFrame.union, labelled_violations)
    warehouse.replace(
        tables.FINDINGS,
        findings.groupBy(*findings.columns).agg(count("*").alias("n_findings")),
    )
    if fatal_finding := warehouse.read(tables.FINDINGS).filter("fatal").first():
        raise TableError(
            f"{fatal_finding.check} in match {fatal_finding.match_id}; see {tables.FINDINGS} for all findings"
        )
