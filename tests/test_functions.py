"""Test the rounding, geometry and clock column expressions and the Voronoi area shares."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import numpy as np
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullifzero

from pitchflow import Config
from pitchflow.functions import clock, geometry, rounding, voronoi


def evaluate_columns(spark, *columns: Column) -> list:
    return list(spark.range(1).select(*columns).first())


def number(value: float | None) -> Column:
    return lit(value).cast("double")


def test_rounded_sums_match_decimal_arithmetic(spark):
    rng = random.Random(3)
    terms = [
        (
            Decimal(rng.randint(0, 12_000)) / 200,
            Decimal(rng.randint(-7_000, 7_000)) / 100,
        )
        for _ in range(5_000)
    ]
    df = spark.createDataFrame(pd.DataFrame(terms, columns=["a", "b"], dtype=float))
    rounded = [
        row[0] for row in df.select(rounding.round_half_up(df.a + df.b, 2)).collect()
    ]
    assert rounded == [
        float((a + b).quantize(Decimal("0.01"), ROUND_HALF_UP)) for a, b in terms
    ]


def test_rounding_does_not_return_negative_zero(spark):
    assert (
        str(evaluate_columns(spark, rounding.round_half_up(number(-0.001), 2)))
        == "[0.0]"
    )


def test_ratios_round_half_away_from_zero(spark):
    ratios = [
        rounding.rounded_ratio(lit(a), lit(b), 2)
        for a, b in [(201, 200), (-201, 200), (2, 3), (1, 0)]
    ]
    assert evaluate_columns(spark, *ratios) == [1.01, -1.01, 0.67, None]


@pytest.mark.parametrize(
    ("x", "y", "zone"),
    [
        (34.99, 22.66, "first-third_left"),
        (35, 22.67, "second-third_centre"),
        (70, 45.33, "final-third_centre"),
        (-3, 80, "first-third_right"),
        (None, 1, "final-third_left"),
        (None, None, "final-third_right"),
    ],
)
def test_maps_coordinates_to_pitch_zone(spark, x, y, zone):
    assert evaluate_columns(spark, geometry.pitch_zone(number(x), number(y))) == [zone]


def test_zone_ids_and_labels_round_trip_and_preserve_nulls(spark):
    zone = nullifzero(col("id").cast("int"))
    rows = (
        spark.range(10)
        .select(geometry.zone_label(zone), geometry.zone_id(geometry.zone_label(zone)))
        .collect()
    )
    assert rows == [(None, None), *zip(geometry.ZONES, range(1, 10), strict=True)]


def test_possession_zone_is_mirrored_on_both_axes_for_defending_team(spark):
    mirrored_zones = [
        geometry.possession_zone(lit(zone), lit(False)) for zone in (1, 4, 5)
    ]
    assert evaluate_columns(spark, *mirrored_zones) == [
        "final-third_right",
        "second-third_right",
        "second-third_centre",
    ]


def test_match_clock_floors_seconds_and_does_not_truncate_minutes(spark):
    clock_columns = [
        clock.format_match_clock(lit(frames)) for frames in (24, 25, 1_499, 150_000)
    ]
    assert evaluate_columns(spark, *clock_columns) == [
        "00:00",
        "00:01",
        "00:59",
        "100:00",
    ]
    assert evaluate_columns(
        spark, clock.format_match_clock(lit(61), Config(frames_per_second=1))
    ) == ["01:01"]


def test_config_rejects_zero_block_frames():
    with pytest.raises(ValueError, match="block_frames"):
        Config(block_frames=0)


@pytest.mark.parametrize("grid", [0.01, 17])
def test_voronoi_area_shares_match_dense_sampling(grid):
    """The coarse grid covers degenerate cases: coincident, collinear or cocircular players and cell edges on touchlines."""
    rng = np.random.default_rng(0)
    x, y = (
        np.round(rng.uniform(-extent, extent, (40, 8)) / grid) * grid
        for extent in (60, 55)
    )
    is_home = np.tile(np.arange(8) < 4, (40, 1))
    shares = voronoi.compute_home_shares(x, y, is_home, np.tile([105.0, 68.0], (40, 1)))

    steps = np.arange(30_000) + 0.5
    sample_x = steps / len(steps) * 105 - 52.5
    sample_y = steps * (5**0.5 - 1) / 2 % 1 * 68 - 34
    for frame in range(40):
        distances = np.hypot(sample_x - x[frame, :, None], sample_y - y[frame, :, None])
        home_control = (
            1 + np.sign(distances[4:].min(axis=0) - distances[:4].min(axis=0))
        ) / 2
        assert shares[frame] == pytest.approx(
            home_control.reshape(3, -1).mean(axis=1), abs=0.002
        )
