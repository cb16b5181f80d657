"""Tests for the quenching correction when the profiles exceed the broadcast threshold."""

from driftwing.plans.science.quenching import correct_quenching
from tests.support import physical_plan, values


def test_samples_are_enriched_with_profile_attributes_in_single_join(strained):
    readings = {1: [4.0, 4.0, 4.0], 2: [1.0, 2.0, 4.0], 3: [1.0]}
    samples_df = strained.createDataFrame(
        [
            ("g", n, 1.0 + 5 * i, x, 2.0)
            for n, xs in readings.items()
            for i, x in enumerate(xs)
        ],
        "deployment STRING, profile_id BIGINT, idepth DOUBLE, flr DOUBLE, beta DOUBLE",
    )
    cycles_df = strained.createDataFrame(
        [("g", 1, False, 1), ("g", 2, True, 1)],
        "deployment STRING, profile_id BIGINT, is_day BOOLEAN, cycle_no BIGINT",
    )
    corrected_df = correct_quenching(samples_df, cycles_df, "flr")
    assert physical_plan(corrected_df).count("Join") == 1
    expected = [(1, 4)] * 3 + [(2, 4)] * 3 + [(3, 1)]
    assert values(corrected_df, "profile_id", "flr_corrected") == expected
