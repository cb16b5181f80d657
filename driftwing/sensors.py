"""Constants shared by all jobs: series keys, sensor columns and product variables."""

# A deployment has two series: the full data read after recovery (delayed) and the downsampled
# data transmitted at sea (rt).
DATA_MODES = ("delayed", "rt")
SERIES_KEYS = ("deployment", "data_mode")

FLIGHT_CLOCK = "m_present_time"
SCIENCE_CLOCK = "sci_m_present_time"

# Maps each interpolated variable to its source sensor.
INTERPOLATED = {
    "ilatitude": "latitude",
    "ilongitude": "longitude",
    "idepth": "depth",
    "imdepth": "m_depth",
    "impitch": "m_pitch",
    "imroll": "m_roll",
}

# Maps clean table columns to product columns for the commonly used variables, in product order.
COMMON_VARIABLES = {
    "latitude": "latitude",
    "longitude": "longitude",
    "depth": "depth",
    "m_depth": "m_depth",
    "m_heading": "m_heading",
    "m_pitch": "m_pitch",
    "m_roll": "m_roll",
    "ilatitude": "lat",
    "ilongitude": "lon",
    "idepth": "idepth",
    "impitch": "impitch",
    "imroll": "imroll",
    "sci_water_cond": "conductivity",
    "density": "density",
    "sci_water_pressure": "pressure",
    "salinity": "salinity",
    "sci_water_temp": "temperature",
    "sci_flbbcd_bb_units": "beta700",
    "sci_flbbcd_chlor_units": "chlorophyll_a",
    "sci_flbbcd_cdom_units": "cdom",
    "sci_flbbcd_therm": "sci_flbbcd_therm",
    "sci_oxy4_oxygen": "oxy4_oxygen",
    "sci_oxy4_saturation": "oxy4_saturation",
    "sci_oxy4_temp": "oxy4_temp",
    "m_final_water_vx": "m_final_water_vx",
    "m_final_water_vy": "m_final_water_vy",
    "c_wpt_lat": "c_wpt_lat",
    "c_wpt_lon": "c_wpt_lon",
}

# Sensors with a dedicated column in staged rows; the rest are stored in `other_sensors`.
SENSOR_COLUMNS = tuple(name for name in COMMON_VARIABLES if name not in INTERPOLATED)
