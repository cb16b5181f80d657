"""Tests for scalar functions against published reference values and hand-calculated cases."""

from datetime import datetime
from itertools import product

import pytest

from driftwing.functions import numeric, position, scattering, seawater, text, times
from tests import plain_scattering


@pytest.fixture
def evaluate(spark):
    def evaluate_expressions(*expressions: str) -> list:
        return list(spark.range(1).selectExpr(*expressions).first())

    return evaluate_expressions


def test_seawater_matches_unesco_check_values(evaluate):
    conductivity = numeric.number(1.888091 * seawater.STANDARD_CONDUCTIVITY)
    ratio = seawater.conductivity_ratio(conductivity, "40D", "10000D")
    salinity, deep_density, fresh_density, surface_density, sound_speed, lapse_rate = (
        evaluate(
            seawater.practical_salinity(ratio, "40D"),
            seawater.density("35D", "25D", "10000D"),
            seawater.density("0D", "5D", "0D"),
            seawater.surface_density("35D", "5D"),
            seawater.sound_speed("40D", "40D", "10000D"),
            seawater.lapse_rate("40D", "40D", "10000D"),
        )
    )
    assert salinity == pytest.approx(40, abs=1e-5)
    assert (deep_density, fresh_density, surface_density) == pytest.approx(
        (1062.53817, 999.96675, 1027.67547), abs=1e-5
    )
    assert sound_speed == pytest.approx(1731.995, abs=1e-3)
    assert lapse_rate == pytest.approx(3.255976e-4, abs=1e-10)


def test_oxygen_solubility_matches_published_check_value(evaluate):
    solubility = seawater.oxygen_solubility("35D", seawater.oxygen_temperature("10D"))
    assert evaluate(solubility) == pytest.approx([6.315], abs=1e-3)


def test_salinity_increases_scattering_by_about_thirty_percent(evaluate):
    def build_scattering_expr(salinity: str) -> str:
        index = scattering.refractive_index(salinity, "20D", 700)
        return scattering.water_scattering(salinity, "20D", index, 124, 700)

    fresh, saline = evaluate(build_scattering_expr("0D"), build_scattering_expr("35D"))
    assert saline == pytest.approx(5e-5, rel=0.05)
    assert saline / fresh == pytest.approx(1.3, abs=0.03)
    assert scattering.water_backscatter_ratio(124) == pytest.approx(6.3762, abs=1e-4)


def test_pure_water_scattering_matches_measurements(evaluate):
    # Morel's (1968) measurements at 90 degrees and 20 C, in m^-1 sr^-1, keyed by wavelength.
    measured = {366: 4.53e-4, 405: 2.90e-4, 436: 2.12e-4, 546: 0.835e-4, 578: 0.660e-4}
    modelled = evaluate(
        *(
            scattering.water_scattering("0D", "20D", index, 90, wavelength)
            for wavelength in measured
            for index in [scattering.refractive_index("0D", "20D", wavelength)]
        )
    )
    assert list(modelled) == pytest.approx(list(measured.values()), rel=0.02)


@pytest.mark.parametrize("angle, wavelength", [(124, 700), (90, 436), (150, 532)])
def test_seawater_scattering_matches_reference_model_over_full_range(
    spark, angle, wavelength
):
    conditions = list(
        product((0.0, 0.5, 8.0, 20.0, 35.0, 50.0), (-5.0, 0.0, 10.0, 25.0, 50.0))
    )
    index = scattering.refractive_index("s", "t", wavelength)
    scattering_expr = scattering.water_scattering("s", "t", index, angle, wavelength)
    actual = (
        spark.createDataFrame(conditions, "s DOUBLE, t DOUBLE")
        .selectExpr(scattering_expr)
        .collect()
    )
    expected = [
        plain_scattering.volume_scattering(*condition, angle, wavelength)
        for condition in conditions
    ]
    assert [beta for [beta] in actual] == pytest.approx(expected, rel=1e-3)


def test_water_backscatter_ratio_matches_integral_over_backward_angles():
    at_sensor_angle = plain_scattering.volume_scattering(35, 5, 124, 700)
    integrated = plain_scattering.backscattering(35, 5, 700)
    assert scattering.water_backscatter_ratio(124) == pytest.approx(
        integrated / at_sensor_angle, rel=1e-5
    )


def test_decimal_degrees_preserves_sign(evaluate):
    readings = ("-6330D", "30D", "-30D", "18000D", "0D")
    assert evaluate(*map(position.decimal_degrees, readings)) == [
        -63.5,
        0.5,
        -0.5,
        180,
        0,
    ]


def test_daylight_hours_range_from_polar_night_to_midnight_sun(evaluate):
    solstice = "TIMESTAMP_NTZ'2023-06-21 00:00:00'"
    hours = evaluate(
        *(position.daylight_hours(solstice, lat) for lat in ("80D", "0D", "-80D"))
    )
    assert hours == [24, 12, 0]
    midnight_sun, noon_at_dateline, night = evaluate(
        position.is_daytime(solstice, "0D", "24D", 0),
        position.is_daytime(solstice, "-180D", "12D", 0),
        position.is_daytime(solstice, "0D", "12D", 1),
    )
    assert midnight_sun and noon_at_dateline and not night


def test_parse_timestamp_strict_requires_valid_time_in_exact_format(evaluate):
    valid = "20240229-235959"
    invalid = (
        "20230229-000000",
        "20240229-235960",
        "20240229-240000",
        f" {valid}",
        f"{valid}\n",
        "",
    )
    parsed = evaluate(
        *(
            times.parse_timestamp_strict(text.quote(t), "yyyyMMdd-HHmmss")
            for t in (valid, *invalid)
        )
    )
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59), *[None] * len(invalid)]


def test_clock_times_round_to_microseconds_and_are_null_out_of_range(evaluate):
    epoch_seconds = ("1.0000006D", "0D", "-1D", "2147483648D")
    expected = [datetime(1970, 1, 1, 0, 0, 1, 1), datetime(1970, 1, 1), None, None]
    assert evaluate(*map(times.clock_time, epoch_seconds)) == expected


def test_extensions_ignore_leading_and_trailing_dots(evaluate):
    names = ("a.tar.gz", ".rc", "x.", "f", "..a")
    assert evaluate(*(text.extension(text.quote(n)) for n in names)) == [
        ".gz",
        "",
        "",
        "",
        ".a",
    ]


def test_quote_round_trips_special_characters(evaluate):
    special_chars = "it's \\n \\ ${spark.app.name} $, \" \n ü"
    assert evaluate(text.quote(special_chars)) == [special_chars]


def test_csv_fields_are_quoted_only_when_needed(evaluate):
    fields = ("'plain text'", "'a,b'", """'say "so"'""", "NULL", "1.5D")
    expected = ["plain text", '"a,b"', '"say ""so"""', "", "1.5"]
    assert evaluate(*map(text.csv_field, fields)) == expected
