"""Write self-describing data products and the catalog used to look them up."""

from pyspark.sql import DataFrame, SparkSession

from driftwing.operators.columns import derive, project
from driftwing.plans.fleet.configuration import read_configuration
from driftwing.plans.products.description import (
    EXTENT,
    TITLE,
    describe_series,
    needs_gaps,
)
from driftwing.plans.products.profiles import (
    split_into_profiles,
    index_profiles,
    write_profile_index,
    write_profiles,
)
from driftwing.plans.products.trajectory import common_series, write_trajectory
from driftwing.sensors import SERIES_KEYS
from driftwing.session import run_concurrently
from driftwing.sinks.products import ProductStore
from driftwing.sinks.tables import replace_partitions
from driftwing.sources.inputs import read_input
from driftwing.workspace import output_root, scratch_scope

_COVERAGE_COLUMNS = (
    *("n_rows", "coverage_start", "coverage_end"),
    *(f"{name}_{bound}" for name in EXTENT for bound in ("min", "max")),
)


def list_products(metadata_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return one catalog row per trajectory from `describe_series` and per profile in the index."""
    name_expr = "concat_ws('-', deployment, data_mode, 'trajectory')"
    trajectories_df = derive(
        metadata_df, product_name=name_expr, product_kind="'trajectory'"
    )
    profiles_df = derive(
        index_df, product_name="profile_name", product_kind="'profile'"
    )
    base_cols = (*SERIES_KEYS, "product_name", "product_kind", *_COVERAGE_COLUMNS)
    centre_cols = ("profile_lat", "profile_lon")
    products_df = profiles_df.select(*base_cols, *centre_cols).union(
        project(trajectories_df, *base_cols, "NULL", "NULL")
    )
    array_exprs = {
        "variables": "transform(variables, x -> concat_ws('', x.name, '[', x.attrs.units, ']'))",
        "instruments": "sort_array(array_distinct(instruments.nc_var_name))",
    }
    concat_exprs = {
        name: f"concat_ws(',', {expr})" for name, expr in array_exprs.items()
    }
    series_attrs_df = project(metadata_df, *SERIES_KEYS, **concat_exprs, title=TITLE)
    return products_df.join(series_attrs_df, list(SERIES_KEYS)).select(
        *base_cols, *array_exprs, "title", *centre_cols
    )


def described_products(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write trajectories and profiles with embedded metadata, and return their `catalog`.

    Each variable includes its units and other attributes. Each file includes the platform,
    instruments and global attributes, and the profile index records these for every profile.
    """
    staged_df, spans_df = (
        read_input(spark, data_dir, name) for name in ("sensor_rows", "profile_spans")
    )
    store = ProductStore.covering(staged_df, output_root(spark, out_dir))
    configuration = read_configuration(spark, data_dir)
    with scratch_scope(spark):
        series_df = common_series(staged_df, needs_gaps(configuration))
        profiles_df = split_into_profiles(series_df, spans_df)
        metadata_df, index_df = run_concurrently(
            spark,
            lambda: describe_series(series_df, configuration),
            lambda: index_profiles(series_df, spans_df, profiles_df),
        )
        run_concurrently(
            spark,
            lambda: write_profile_index(index_df, metadata_df, store),
            lambda: write_profiles(profiles_df, spans_df, metadata_df, store),
            lambda: write_trajectory(series_df, metadata_df, store),
        )
        catalog_df = list_products(metadata_df, index_df).hint(
            "rebalance", *SERIES_KEYS
        )
        path = f"{store.root}/catalog"
        return replace_partitions(
            catalog_df, path, SERIES_KEYS, ["product_name"], store.covered
        )
