"""Tests that the cleaning pipeline scales to more profiles than can be broadcast."""

from driftwing.operators import rolling
from driftwing.operators.series import by_range
from driftwing.plans.science import dataset
from driftwing.plans.science.samples import read_samples
from driftwing.plans.science.settings import ScienceSettings
from tests.support import at, recorded_plans, values, write_tables


def test_dives_are_numbered_without_joining_the_samples(strained, tmp_path):
    base_row = {
        "deployment": "g",
        "idepth": 5,
        "pressure": 5,
        "temperature": 4,
        "salinity": 35,
    }
    times = [(1, 0), (1, 20), (2, 20), (2, 40), (3, 50)]
    rows = [
        {"profile_id": n, "sample_time": at(seconds), **base_row}
        for n, seconds in times
    ]
    samples_df = read_samples(strained, write_tables(tmp_path, profile_samples=rows))
    with recorded_plans() as plans:
        cleaned_df = dataset.clean_ctd(samples_df, ScienceSettings())
    assert "Join" not in plans[-1]
    assert values(cleaned_df, "profile_id", "dive") == [
        (1, 1),
        (1, 1),
        (2, 1.5),
        (2, 1.5),
        (3, 2),
    ]


def test_many_short_series_are_partitioned_by_row_count(strained):
    strained.conf.set("spark.driftwing.taskRows", "100")
    df = strained.range(1600).selectExpr("id DIV 5 AS top", "id", "1D AS value")
    smoothed_df = rolling.rolling(
        *by_range(df, ["top"], ["id"]), {"x": ("value", rolling.mean(3))}
    )
    actual = (
        smoothed_df.selectExpr("spark_partition_id() AS task", "x")
        .toArrow()
        .to_pandas()
    )
    assert actual.task.value_counts().max() <= 250 and actual.x.tolist() == [1] * 1600
