"""Registry of jobs by name, used by the CLI and schedulers."""

from driftwing.plans import run
from driftwing.plans.fleet import catalog, configuration, deployments, filing, listings
from driftwing.plans.imagery import metadata, names, settings
from driftwing.plans.ingest import loading, per_file, segments
from driftwing.plans.products import (
    acoustics,
    cleaning,
    combined,
    daily,
    described,
    full_trajectory,
    late_files,
    profiles,
    quality,
    track,
    trajectory,
)
from driftwing.plans.science import (
    calibration,
    dataset,
    filters,
    gridding,
    light,
    optics,
    outliers,
    physics,
    quenching,
    samples,
    sections,
)
from driftwing.streaming import (
    changing_folder,
    files,
    gaps,
    pairing,
    refresh,
    rows,
    sessions,
    summaries,
)

_ALL_JOBS = (
    deployments.deployment_validation,
    deployments.deployment_instruments,
    catalog.sensor_catalog,
    listings.folder_listing,
    listings.folder_layout_check,
    listings.extension_audit,
    filing.realtime_file_sync,
    filing.cache_lowercase_plan,
    filing.object_move_plan,
    segments.segment_convert_merge,
    segments.segment_merge_ranges,
    segments.conversion_audit,
    segments.segment_pairing,
    segments.segment_merged_readings,
    segments.segment_cache_check,
    per_file.gps_decimal_track,
    per_file.ctd_derived_variables,
    per_file.profile_detection,
    loading.dba_stage_load,
    loading.dba_rejected_input,
    loading.dba_parse_long,
    loading.dba_parse_ranges,
    loading.dba_sensor_inventory,
    cleaning.clean_interpolate,
    cleaning.cleaning_audit,
    cleaning.dedupe_coalesce,
    late_files.late_file_merge,
    trajectory.trajectory_product,
    trajectory.dba_to_trajectory,
    trajectory.segments_to_trajectory,
    trajectory.trajectory_date_slice,
    daily.stored_date_slice,
    full_trajectory.trajectory_full_product,
    combined.combined_products,
    track.dateline_track,
    track.great_circle_track,
    profiles.profile_product,
    described.described_products,
    profiles.profile_centers,
    acoustics.acoustics_support_files,
    acoustics.acoustics_depth_file,
    quality.coverage_attributes,
    quality.valid_range_flags,
    quality.approx_outlier_bounds,
    quality.realtime_delayed_drift,
    names.image_name_audit,
    names.image_name_lists,
    names.image_random_folders,
    names.image_prefix_rename_plan,
    metadata.image_metadata,
    metadata.image_metadata_lenient,
    metadata.image_profile_coverage,
    settings.camera_settings_timeline,
    settings.camera_config_timeline,
    settings.image_camera_settings,
    run.deployment_products_run,
    run.raw_to_products_run,
    configuration.config_load,
    samples.dive_numbering,
    samples.science_gap_fill,
    samples.variable_statistics,
    samples.profile_attribute_merge,
    samples.profile_sample_extract,
    outliers.outlier_mask_iqr,
    outliers.outlier_mask_std,
    outliers.horizontal_outlier_profiles,
    outliers.bad_optical_profiles,
    filters.despike_median,
    filters.despike_minmax,
    filters.despike_hampel,
    filters.rolling_statistics,
    filters.moving_envelope,
    filters.savitzky_golay_smooth,
    filters.smoothing_effects,
    physics.physics_cleaning,
    physics.potential_density,
    physics.density_comparison,
    physics.mixed_layer_depth,
    physics.mixed_layer_mask,
    physics.oxygen_conversion,
    optics.total_backscatter,
    optics.dark_count_correction,
    optics.backscatter_processing,
    optics.fluorescence_cleaning,
    quenching.day_night_periods,
    quenching.night_fluorescence_ratio,
    quenching.quenching_correction,
    quenching.fluorescence_processing,
    light.par_dark_correction,
    light.par_processing,
    light.photic_depth,
    gridding.auto_bin_sizes,
    gridding.section_grid_auto,
    gridding.section_grid_custom,
    calibration.bottle_matchup_depth,
    calibration.bottle_matchup_density,
    calibration.salinity_calibration_fit,
    calibration.salinity_calibrated,
    dataset.science_qc_dataset,
    dataset.science_calibrated_dataset,
    sections.profiles_to_sections,
    files.stream_dba_ingest,
    pairing.stream_segment_pairing,
    rows.stream_dedupe_first,
    rows.stream_clean_upsert,
    gaps.stream_interpolation,
    summaries.stream_hourly_coverage,
    sessions.stream_surfacing_sessions,
    refresh.realtime_refresh_run,
    changing_folder.changing_folder_refresh,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
