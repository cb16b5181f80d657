"""DuckDB reference queries that compute the expected results of this package's jobs for tests.

Each cleaning step takes a query and returns a query that transforms one column, so chained steps
mirror the jobs they verify.
"""

from driftwing.functions.sql import (
    DENSITY,
    LAPSE_RATE,
    SURFACE_DENSITY,
    WATER_SCATTERING,
)
from driftwing.operators.sql import finite, interpolated, polynomial
from driftwing.plans.products.sql import NAMED_SPANS, TRAJECTORY_PRODUCT
from driftwing.plans.science.samples import SCIENCE_VARIABLES

PROFILE = "deployment, profile_id"
KEY = f"{PROFILE}, sample_time"

SAMPLES = f"""
SELECT {KEY}, lat, lon, {", ".join(f"{finite(v)}::DOUBLE AS {v}" for v in SCIENCE_VARIABLES)}
FROM profile_samples"""
_PROFILES = f"SELECT DISTINCT {PROFILE} FROM profile_samples"


def _with_columns(rows: str, **columns: str) -> str:
    return f"SELECT *, {', '.join(f'{expr} AS {name}' for name, expr in columns.items())} FROM ({rows})"


def _replace_columns(rows: str, **columns: str) -> str:
    replacements = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    return f"SELECT * REPLACE ({replacements}) FROM ({rows})"


def _fill_gaps(col: str) -> str:
    return interpolated(col, "deployment", "sample_time, profile_id")


def _moving(agg_expr: str, col: str, size: int) -> str:
    """Return SQL that evaluates `agg_expr` over a centred window of non-null `col` values."""
    return f"""{agg_expr} OVER (PARTITION BY deployment, {col} IS NULL
        ORDER BY sample_time, profile_id
        ROWS BETWEEN {size // 2} PRECEDING AND {size // 2} FOLLOWING)"""


def _smoothed(col: str, weights: list[int]) -> str:
    values = _moving(f"list(coalesce({col}, 0))", col, len(weights))
    return f"""CASE WHEN {col} IS NOT NULL AND len({values}) = {len(weights)}
        THEN list_dot_product({values}, {weights}) / {sum(weights)} ELSE {col} END"""


# Published coefficients of the 11-point linear and quadratic Savitzky-Golay filters.
_LINE = [1] * 11
_PARABOLA = [-36, 9, 44, 69, 84, 89, 84, 69, 44, 9, -36]


def _percentile(col: str, fraction: float, condition: str = "true") -> str:
    return f"quantile_cont({col}, {fraction}) FILTER ({condition}) OVER (PARTITION BY deployment)"


def _within_quartiles(col: str, k: float) -> str:
    q1 = _percentile(col, 0.25)
    q3 = _percentile(col, 0.75)
    margin = f"{k} * ({q3} - {q1})"
    return f"CASE WHEN {col} BETWEEN {q1} - {margin} AND {q3} + {margin} THEN {col} END"


def _within_deviations(col: str, k: float) -> str:
    window = "OVER (PARTITION BY deployment)"
    return f"CASE WHEN abs({col} - avg({col}) {window}) <= {k} * stddev_pop({col}) {window} THEN {col} END"


def _horizontal_outliers(
    rows: str, col: str, min_depth: float, max_outlier_fraction: float
) -> str:
    return f"""
    WITH cells AS (SELECT {PROFILE}, floor(idepth / 10) * 10 AS top, avg({col}) AS value
                   FROM {rows} WHERE idepth + {col} IS NOT NULL GROUP BY ALL),
    offsets AS (SELECT *, avg(value) OVER (PARTITION BY deployment, top ORDER BY profile_id
                    ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) - value AS off FROM cells),
    judged AS (SELECT *, abs(off - avg(off) OVER w) > 3 * stddev_pop(off) OVER w AS outlier
               FROM offsets WINDOW w AS (PARTITION BY deployment))
    SELECT {PROFILE}, count(top) AS n_cells, count(*) FILTER (outlier) AS n_outliers,
           n_cells > 0 AND n_outliers / n_cells > {max_outlier_fraction} AS masked
    FROM ({_PROFILES}) LEFT JOIN (FROM judged WHERE top >= {min_depth}) USING ({PROFILE})
    GROUP BY 1, 2"""


def _clean_physics(rows: str, col: str, k: float, min_depth: float) -> str:
    masked = f"""
    WITH bounded_{col} AS MATERIALIZED ({_replace_columns(rows, **{col: _within_quartiles(col, k)})})
    SELECT b.* REPLACE (CASE WHEN NOT masked THEN {col} END AS {col})
    FROM bounded_{col} b JOIN ({_horizontal_outliers(f"bounded_{col}", col, min_depth, 0.2)}) USING ({PROFILE})"""
    despiked = _replace_columns(masked, **{col: _moving(f"median({col})", col, 5)})
    return _replace_columns(despiked, **{col: _smoothed(col, _PARABOLA)})


def _flag_fouled_profiles(rows: str, col: str, agg_func: str, k: float) -> str:
    return f"""
    SELECT *, {agg_func}(deep_value) OVER w + {k} * stddev_pop(deep_value) OVER w AS deep_limit,
           coalesce(deep_value > deep_limit + 1e-10, false) AS bad
    FROM (SELECT {PROFILE}, '{col}' AS variable, {agg_func}({col}) FILTER (idepth > 300) AS deep_value
          FROM {rows} GROUP BY ALL)
    WINDOW w AS (PARTITION BY deployment)"""


def _without_fouled(rows: str, col: str, agg_func: str) -> str:
    return f"""
    WITH counts_{col} AS MATERIALIZED ({rows})
    SELECT c.* REPLACE (CASE WHEN NOT bad THEN {col} END AS {col}), bad AS bad_{col}
    FROM counts_{col} c JOIN ({_flag_fouled_profiles(f"counts_{col}", col, agg_func, 1)}) USING ({PROFILE})"""


def _potential_density(
    rows: str, salinity: str, temperature: str, pressure: str
) -> str:
    step = f"-{pressure} * {LAPSE_RATE}"
    rows = _with_columns(
        rows, s=f"if({salinity} >= 0, {salinity}, NULL)", t=temperature, p=pressure
    )
    rows = _replace_columns(
        _with_columns(rows, k=step, q=step), t="t + 0.5 * k", p="p / 2"
    )
    rows = _replace_columns(
        _replace_columns(rows, k=step),
        t="t + 0.29289322 * (k - q)",
        q="0.58578644 * k + 0.121320344 * q",
    )
    rows = _replace_columns(
        _replace_columns(rows, k=step),
        t="t + 1.707106781 * (k - q)",
        q="3.414213562 * k - 4.121320344 * q",
    )
    rows = _replace_columns(
        _replace_columns(rows, p="0"), t=f"t + ({step} - 2 * q) / 6"
    )
    rows = _with_columns(rows, dens0=finite(SURFACE_DENSITY))
    return f"SELECT * EXCLUDE (s, t, p, k, q), t + 0 * dens0 AS theta FROM ({rows})"


def _total_backscatter(rows: str, counts: str, temperature: str, salinity: str) -> str:
    rows = _with_columns(
        rows, beta=f"({counts} - 49) * 3.217e-5", t=temperature, s=salinity
    )
    in_model_range = "t BETWEEN -5 AND 50 AND s BETWEEN 0 AND 50"
    rows = _with_columns(
        rows, beta_sw=f"CASE WHEN {in_model_range} THEN {WATER_SCATTERING} END"
    )
    angular_factor = "(1 + pow(cos(radians(124)), 2) * 0.961 / 1.039)"
    total_scattering = f"8 * pi() / 3 * beta_sw / {angular_factor} * 2.039 / 1.039"
    return _with_columns(
        rows, bback=f"2 * pi() * 1.076 * (beta - beta_sw) + {total_scattering} / 2"
    )


def _backscatter(rows: str, temperature: str, salinity: str) -> str:
    rows = _without_fouled(
        _with_columns(rows, bb=_within_quartiles("bb700_raw", 2)), "bb", "median"
    )
    rows = _total_backscatter(rows, "bb", temperature, salinity)
    rows = _with_columns(
        rows, dark=_percentile("bback", 0.95, "idepth BETWEEN 200 AND 400")
    )
    rows = _replace_columns(rows, bback="bback - coalesce(dark, 0)")
    rows = _with_columns(rows, low=_moving("min(bback)", "bback", 11))
    rows = _with_columns(rows, bbp700=_moving("max(low)", "low", 11))
    return _with_columns(rows, bbp700_spikes="bback - bbp700")


def _fluorescence(rows: str, offset: float = 53, scale: float = 0.0121) -> str:
    rows = _replace_columns(
        _without_fouled(_with_columns(rows, flr="flr_raw"), "flr", "avg"),
        flr=f"flr - {offset}",
    )
    dark_count = _percentile("flr", 0.95, "idepth BETWEEN 300 AND 400")
    rows = _replace_columns(rows, flr=f"(flr - coalesce({dark_count}, 0)) * {scale}")
    return _with_columns(rows, flr_clean=_moving("median(flr)", "flr", 11))


DIVE_NUMBERING = f"""
WITH marked AS (SELECT *, sample_time = min(sample_time) OVER (PARTITION BY {PROFILE}) AS opens
                FROM profile_samples)
SELECT {KEY}, count(*) FILTER (opens)
           OVER (PARTITION BY deployment ORDER BY sample_time, profile_id) AS profile_no,
       profile_no / 2 + 0.5 AS dive, profile_direction
FROM marked
LEFT JOIN (SELECT profile_id, profile_direction FROM profile_files) USING (profile_id)"""

SCIENCE_GAP_FILL = f"""
SELECT {KEY}, {_fill_gaps("salinity")} AS salinity, {_fill_gaps("temperature")} AS temperature,
       {_fill_gaps("pressure")} AS pressure, {_fill_gaps("density")} AS density
FROM ({SAMPLES})"""

VARIABLE_STATISTICS = f"""
SELECT deployment, variable, count(v) AS n_values, avg(v) AS mean_value,
       stddev_samp(v) AS std_value, min(v) AS min_value, quantile_cont(v, 0.25) AS p25,
       quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM (SELECT deployment, unnest({list(SCIENCE_VARIABLES)}) AS variable,
             unnest([{", ".join(SCIENCE_VARIABLES)}]) AS v FROM ({SAMPLES}))
GROUP BY ALL"""

PROFILE_ATTRIBUTE_MERGE = """
SELECT deployment, attr_name, any_value(v) AS attr_value, count(v) AS n_files
FROM (SELECT deployment, unnest(map_keys(attrs)) AS attr_name, unnest(map_values(attrs)) AS v
      FROM profile_files)
GROUP BY ALL HAVING count(DISTINCT v) = 1"""

PROFILE_SAMPLE_EXTRACT = """
SELECT profile_id, deployment, file_name,
       row_number() OVER (PARTITION BY deployment ORDER BY file_name, profile_id) AS position,
       (SELECT count(*) FROM profile_samples s WHERE s.profile_id = f.profile_id) AS n_samples
FROM profile_files f QUALIFY position BETWEEN 204 AND 230"""

OUTLIER_MASK_IQR = f"""
SELECT {KEY}, {_within_quartiles("salinity", 1.5)} AS salinity_iqr,
       {_within_quartiles("bb700_raw", 3)} AS bb700_iqr,
       {_within_quartiles("flr_raw", 100)} AS flr_iqr
FROM ({SAMPLES})"""

OUTLIER_MASK_STD = f"""
SELECT {KEY}, {_within_deviations("salinity", 1.5)} AS salinity_std,
       {_within_deviations("bb700_raw", 3)} AS bb700_std
FROM ({SAMPLES})"""

HORIZONTAL_OUTLIER_PROFILES = _horizontal_outliers(f"({SAMPLES})", "salinity", 400, 0.1)

BAD_OPTICAL_PROFILES = f"""
({_flag_fouled_profiles(f"({SAMPLES})", "bb700_raw", "median", 1)})
UNION ALL ({_flag_fouled_profiles(f"({SAMPLES})", "flr_raw", "avg", 4)})"""

DESPIKE_MEDIAN = f"""
SELECT {KEY}, {_moving("median(salinity)", "salinity", 5)} AS baseline, salinity - baseline AS spike
FROM ({SAMPLES})"""

DESPIKE_MINMAX = f"""
SELECT {KEY}, {_moving("max(low)", "low", 7)} AS baseline, bb700_raw - baseline AS spike
FROM ({_with_columns(SAMPLES, low=_moving("min(bb700_raw)", "bb700_raw", 7))})"""

ROLLING_STATISTICS = f"""
SELECT {KEY}, avg(salinity) OVER w AS roll_mean, median(salinity) OVER w AS roll_median,
       stddev_pop(salinity) OVER w AS roll_std, min(salinity) OVER w AS roll_min,
       max(salinity) OVER w AS roll_max, quantile_cont(salinity, 0.75) OVER w AS roll_p75
FROM ({SAMPLES})
WINDOW w AS (PARTITION BY deployment, salinity IS NULL ORDER BY sample_time, profile_id
             ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)"""

MOVING_ENVELOPE = f"""
SELECT {KEY}, {_moving("quantile_cont(salinity, 0.05)", "salinity", 2001)} AS slow_low,
       {_moving("median(salinity)", "salinity", 2001)} AS slow_median,
       {_moving("quantile_cont(salinity, 0.95)", "salinity", 2001)} AS slow_high,
       salinity - slow_median AS anomaly
FROM ({SAMPLES})"""

DESPIKE_HAMPEL = f"""
SELECT {KEY}, baseline, spread, abs(salinity - baseline) > 3 * 1.4826::DOUBLE * spread AS is_spike,
       if(is_spike, baseline, salinity) AS cleaned
FROM (SELECT *, {_moving("median(salinity)", "salinity", 11)} AS baseline,
             {_moving("mad(salinity)", "salinity", 11)} AS spread
      FROM ({SAMPLES}))"""

SAVITZKY_GOLAY_SMOOTH = f"""
SELECT {KEY}, {_smoothed("salinity", _LINE)} AS smooth_order1,
       {_smoothed("salinity", _PARABOLA)} AS smooth_order2
FROM ({SAMPLES})"""

SMOOTHING_EFFECTS = f"""
SELECT {PROFILE}, filter_name, count(*) AS n_values, avg(change) AS mean_abs_change,
       max(change) AS max_abs_change
FROM (SELECT {PROFILE}, unnest(['median', 'mean', 'savgol']) AS filter_name,
             abs(unnest([roll_median, roll_mean, smooth_order1]) - salinity) AS change
      FROM ({SAMPLES}) JOIN ({ROLLING_STATISTICS}) USING ({KEY})
      JOIN ({SAVITZKY_GOLAY_SMOOTH}) USING ({KEY}) WHERE salinity IS NOT NULL)
GROUP BY ALL"""


def _physics(rows: str) -> str:
    return _clean_physics(_clean_physics(rows, "temp_qc", 1.5, 0), "salt_qc", 2.5, 400)


PHYSICS_CLEANING = f"""
SELECT {KEY}, temp_qc, salt_qc
FROM ({_physics(_with_columns(SAMPLES, temp_qc="temperature", salt_qc="salinity"))})"""

_DENSE_SAMPLES = _potential_density(SAMPLES, "salinity", "temperature", "pressure")
POTENTIAL_DENSITY = f"SELECT {KEY}, theta, dens0 FROM ({_DENSE_SAMPLES})"

_IN_SITU = _with_columns(
    _with_columns(_DENSE_SAMPLES, s="salinity", t="temperature", p="pressure"),
    rho=DENSITY,
)
DENSITY_COMPARISON = f"""
SELECT {PROFILE}, count(density - rho) AS n_compared, avg(density - rho) AS mean_offset,
       max(abs(density - rho)) AS max_abs_offset, avg(rho - dens0) AS mean_compression
FROM ({_replace_columns(_IN_SITU, rho=finite("rho"))}) GROUP BY ALL"""

MIXED_LAYER_DEPTH = f"""
WITH anchored AS (
    SELECT *, first_value(idepth) OVER w AS ref_depth, first_value(dens0) OVER w AS anchor
    FROM ({_DENSE_SAMPLES}) WHERE idepth + dens0 IS NOT NULL
    WINDOW w AS (PARTITION BY {PROFILE} ORDER BY abs(idepth - 10), sample_time)),
layers AS (
    SELECT {PROFILE}, ref_depth,
           min(idepth) FILTER (idepth > ref_depth AND abs(dens0 - anchor) > 0.03) AS mld
    FROM ({_PROFILES}) LEFT JOIN anchored USING ({PROFILE}) GROUP BY ALL)
SELECT *, CASE WHEN count(mld) OVER w >= 3 THEN avg(mld) OVER w END AS mld_smoothed
FROM layers WINDOW w AS (PARTITION BY deployment ORDER BY profile_id ROWS 9 PRECEDING)"""

MIXED_LAYER_MASK = f"""
SELECT {KEY}, mld, idepth <= mld AS in_layer,
       CASE WHEN in_layer THEN temperature END AS layer_temperature,
       CASE WHEN in_layer THEN salinity END AS layer_salinity
FROM ({SAMPLES}) JOIN ({MIXED_LAYER_DEPTH}) USING ({PROFILE})"""

_SOLUBILITY = f"""exp({polynomial("x", 2.00907, 3.22014, 4.0501, 4.94457, -0.256847, 3.88767)}
    + salinity * {polynomial("x", -0.00624523, -0.00737614, -0.010341, -0.00817083)}
    - 4.88682e-7 * salinity * salinity)"""
OXYGEN_CONVERSION = f"""
SELECT {KEY}, oxy4_oxygen / 44.66 AS o2_ml_l, {finite(_SOLUBILITY)} AS solubility,
       {finite("100 * o2_ml_l / solubility")} AS o2_percent, solubility - o2_ml_l AS aou_ml_l
FROM ({_with_columns(SAMPLES, x="try(ln((298.15 - temperature) / (273.15 + temperature)))")})"""

TOTAL_BACKSCATTER = f"""
SELECT {KEY}, beta, beta_sw, bback
FROM ({_total_backscatter(SAMPLES, "bb700_raw", "temperature", "salinity")})"""

DARK_COUNT_CORRECTION = f"""
SELECT {KEY}, {_percentile("bb700_raw", 0.95, "idepth BETWEEN 200 AND 400")} AS bb700_dark,
       {_percentile("flr_raw", 0.95, "idepth BETWEEN 300 AND 400")} AS flr_dark,
       bb700_raw - coalesce(bb700_dark, 0) AS bb700_corrected,
       flr_raw - coalesce(flr_dark, 0) AS flr_corrected
FROM ({SAMPLES})"""

BACKSCATTER_PROCESSING = f"""
SELECT {KEY}, bb IS NULL AND bb700_raw IS NOT NULL AS masked, dark, bbp700, bbp700_spikes
FROM ({_backscatter(SAMPLES, "temperature", "salinity")})"""

FLUORESCENCE_CLEANING = f"""
SELECT {KEY}, bad_flr AS bad_profile, flr_clean, flr - flr_clean AS flr_spikes
FROM ({_fluorescence(SAMPLES)})"""

_WATER = _physics(
    _with_columns(
        _replace_columns(SAMPLES, pressure=_fill_gaps("pressure")),
        temp_qc=_fill_gaps("temperature"),
        salt_qc=_fill_gaps("salinity"),
    )
)
SCIENCE_QC_DATASET = f"""
WITH water AS MATERIALIZED ({_replace_columns(_WATER, temp_qc=_fill_gaps("temp_qc"))}),
dense AS MATERIALIZED ({_potential_density("FROM water", "salt_qc", "temp_qc", "pressure")})
SELECT {KEY}, dive, temp_qc, salt_qc, dens0, flr_clean AS flr_qc, bbp700, bbp700_spikes
FROM ({_backscatter("FROM dense", "temp_qc", "salt_qc")})
JOIN ({DIVE_NUMBERING}) USING ({KEY}) JOIN ({FLUORESCENCE_CLEANING}) USING ({KEY})"""

DAY_NIGHT_PERIODS = f"""
WITH starts AS (
    SELECT *, -23.44 * cos(radians(360 * (dayofyear(sample_time) + 10) / 365)) AS tilt,
           greatest(-1, least(1, -tan(radians(lat)) * tan(radians(tilt)))) AS cosine,
           2 * degrees(acos(cosine)) / 15 AS daylight_hours,
           fmod(epoch(sample_time::TIME) / 3600 + lon / 15 - 1 + 48, 24) AS h,
           cosine = -1 OR abs(h - 12) < daylight_hours / 2 AS is_day
    FROM profile_samples WHERE isfinite(lat + lon) AND abs(lat) < 90 AND abs(lon) <= 180
    QUALIFY sample_time = min(sample_time) OVER (PARTITION BY {PROFILE})),
dusks AS (SELECT *, NOT is_day AND lag(is_day) OVER w AS dusk
          FROM starts WINDOW w AS (PARTITION BY deployment ORDER BY profile_id))
SELECT {PROFILE}, daylight_hours, is_day,
       1 + count(*) FILTER (dusk) OVER (PARTITION BY deployment ORDER BY profile_id) AS cycle_no
FROM dusks"""

NIGHT_FLUORESCENCE_RATIO = f"""
SELECT deployment, cycle_no, 5 * floor(idepth / 5) AS bin_top, count(*) AS n_samples,
       (avg(flr_raw) - 53) * 0.0121 AS night_flr, (avg(bb700_raw) - 49) * 3.217e-5 AS night_beta,
       CASE WHEN night_beta > 0 THEN night_flr / night_beta END AS ratio
FROM ({SAMPLES}) JOIN ({DAY_NIGHT_PERIODS}) USING ({PROFILE})
WHERE NOT is_day AND flr_raw + bb700_raw IS NOT NULL AND idepth >= 0 GROUP BY 1, 2, 3"""

_DARK_LIGHT = f"""
WITH scaled AS (SELECT *, (par_raw - 0.0108) / 6.202e-4 AS par_scaled,
                       sample_time::TIME >= '23:01:00' AS at_night FROM ({SAMPLES})),
capped AS (SELECT *, {_percentile("par_scaled", 0.9, "at_night")} AS cap FROM scaled)
SELECT *, {_percentile("par_scaled", 0.5, "at_night AND par_scaled <= cap + 1e-12")} AS dark,
       par_scaled - coalesce(dark, 0) AS par_dark
FROM capped"""
PAR_DARK_CORRECTION = f"SELECT {KEY}, par_scaled, dark, par_dark FROM ({_DARK_LIGHT})"


def _fit_decay_curves(rows: str, par_col: str, condition: str) -> str:
    log_par = f"ln(greatest({par_col}, 1e-300))"
    return f"""
    SELECT {PROFILE}, count(*) AS n,
           CASE WHEN count(DISTINCT idepth) > 2 THEN regr_slope({log_par}, idepth) END AS slope,
           CASE WHEN count(DISTINCT idepth) > 2 THEN regr_intercept({log_par}, idepth) END AS intercept
    FROM {rows} WHERE {condition} GROUP BY ALL"""


PAR_PROCESSING = f"""
WITH light AS ({_DARK_LIGHT}),
rebuilt AS (
    SELECT *, CASE WHEN idepth < 5 THEN exp(intercept + slope * idepth) ELSE par_dark END AS par
    FROM light LEFT JOIN (
        {_fit_decay_curves("light", "par_dark", "idepth BETWEEN 5 AND 80 AND par_dark > 1e-6")}
    ) USING ({PROFILE}))
SELECT {KEY}, CASE WHEN isfinite(par) AND par > 0 THEN par ELSE 0 END AS par_qc,
       coalesce(idepth < 5 AND slope IS NOT NULL, false) AS refilled
FROM rebuilt"""

PHOTIC_DEPTH = f"""
WITH processed AS (FROM ({PAR_PROCESSING}) JOIN ({SAMPLES}) USING ({KEY}))
SELECT {PROFILE}, coalesce(n, 0) AS n_lit, -slope AS kd, exp(intercept) AS surface_par,
       CASE WHEN kd > 1e-6 THEN ln(100) / kd END AS euphotic_depth
FROM ({_PROFILES}) LEFT JOIN (
    {_fit_decay_curves("processed", "par_qc", "idepth BETWEEN 0 AND 80 AND par_qc >= 1")}
) USING ({PROFILE})"""

AUTO_BIN_SIZES = f"""
SELECT deployment, 50 * floor(idepth / 50) AS band_top, count(*) AS n_steps,
       median(step) AS median_step, greatest(ceil(median_step * 2) / 2, 0.5) AS bin_size
FROM (SELECT *, abs(idepth - lag(idepth) OVER (PARTITION BY {PROFILE} ORDER BY sample_time)) AS step
      FROM ({SAMPLES}) WHERE idepth IS NOT NULL)
WHERE step IS NOT NULL AND idepth >= 0 GROUP BY 1, 2"""

_CELL_MEANS = f"""
SELECT {PROFILE}, bin_top, bin_bottom, count(*) AS n_samples, avg(temperature) AS temperature,
       avg(salinity) AS salinity, avg(flr_raw) AS flr_raw, avg(cdom) AS cdom"""

SECTION_GRID_AUTO = f"""
WITH steps AS (SELECT *, unnest(range(ceil(50 / bin_size)::INT)) AS n FROM ({AUTO_BIN_SIZES})),
bins AS (SELECT deployment, band_top + n * bin_size AS bin_top,
                least(bin_top + bin_size, band_top + 50) AS bin_bottom FROM steps)
{_CELL_MEANS} FROM ({SAMPLES}) JOIN bins USING (deployment)
WHERE idepth >= bin_top AND idepth < bin_bottom GROUP BY ALL"""

SECTION_GRID_CUSTOM = f"""
WITH edges AS (SELECT range / 2 AS bin_top FROM range(200)
               UNION ALL FROM range(100, 400) UNION ALL FROM range(400, 1000, 2)),
bins AS (SELECT bin_top, lead(bin_top) OVER (ORDER BY bin_top) AS bin_bottom FROM edges)
{_CELL_MEANS} FROM ({SAMPLES}) JOIN bins ON idepth >= bin_top AND idepth < bin_bottom
GROUP BY ALL"""


def _bottle_matchup(bottle_col: str, column: str) -> str:
    timestamp_pattern = "[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}"
    return f"""
WITH bottles AS (
    SELECT bottle_id, deployment, {bottle_col} AS level, sal,
           try_strptime(trim(cast_time, ' '), '%d/%m/%Y %H:%M') AS cast_at
    FROM bottle_samples WHERE isfinite({bottle_col}) AND isfinite(sal) AND cast_at IS NOT NULL
     AND regexp_full_match(trim(cast_time, ' '), '{timestamp_pattern}')),
candidates AS (FROM ({SAMPLES}) WHERE {column} + salinity IS NOT NULL),
nearest AS (
    SELECT bottles.*, min([abs(epoch_us(sample_time) - epoch_us(cast_at)),
                           -epoch_us(sample_time), -profile_id]) AS best
    FROM bottles JOIN candidates USING (deployment) GROUP BY ALL)
SELECT bottle_id, deployment, cast_at, profile_id, sample_time, best[1] / 1e6 AS time_gap_seconds,
       abs({column} - level) AS {bottle_col}_gap, salinity AS glider_salinity, sal AS bottle_salinity
FROM (SELECT *, -best[3] AS profile_id FROM nearest) JOIN candidates USING ({PROFILE})
QUALIFY row_number() OVER (PARTITION BY bottle_id ORDER BY {bottle_col}_gap, sample_time) = 1"""


BOTTLE_MATCHUP_DEPTH = _bottle_matchup("depth", "idepth")
BOTTLE_MATCHUP_DENSITY = _bottle_matchup("density", "density")

# The first two CTEs shadow the archive tables for the rest of the query.
PROFILES_TO_SECTIONS = f"""
WITH profile_samples AS MATERIALIZED (
    SELECT deployment, profile_name AS profile_id, time AS sample_time, lat, lon,
           round(idepth, 6) AS idepth, pressure, temperature, salinity, density, cdom, oxy4_oxygen,
           chlorophyll_a AS flr_raw, beta700 AS bb700_raw, NULL::FLOAT AS par_raw
    FROM ({TRAJECTORY_PRODUCT}) JOIN ({NAMED_SPANS}) USING (deployment, data_mode)
    WHERE data_mode = 'delayed' AND time BETWEEN start_time AND end_time),
profile_files AS (SELECT '' AS profile_id, 0 AS profile_direction),
water AS MATERIALIZED ({_replace_columns(_WATER, temp_qc=_fill_gaps("temp_qc"))}),
dense AS MATERIALIZED ({_potential_density("FROM water", "salt_qc", "temp_qc", "pressure")}),
glow AS (SELECT {KEY}, flr_clean FROM ({_fluorescence(SAMPLES, 0, 1)})),
dives AS (SELECT {PROFILE}, arg_min(dive, sample_time) AS dive
          FROM ({DIVE_NUMBERING}) GROUP BY ALL),
steps AS (SELECT *, unnest(range(ceil(50 / bin_size)::INT)) AS n FROM ({AUTO_BIN_SIZES})),
bins AS (SELECT deployment, band_top + n * bin_size AS bin_top,
                least(bin_top + bin_size, band_top + 50) AS bin_bottom FROM steps)
SELECT deployment, profile_id AS profile_name, dive, bin_top, bin_bottom, count(*) AS n_samples,
       avg(temp_qc) AS temp_qc, avg(salt_qc) AS salt_qc, avg(dens0) AS dens0,
       avg(flr_clean) AS flr_qc, avg(cdom) AS cdom
FROM dense JOIN glow USING ({KEY}) JOIN dives USING ({PROFILE}) JOIN bins USING (deployment)
WHERE idepth >= bin_top AND idepth < bin_bottom GROUP BY ALL"""
