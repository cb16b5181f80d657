"""SQL expressions for glider coordinates and daylight calculations."""

from driftwing.functions.numeric import number
from driftwing.functions.times import to_epoch_micros

AXIAL_TILT_DEGREES = 23.44
# In nanodegrees.
FULL_TURN, _HALF_TURN = 360 * 10**9, 180 * 10**9


def is_valid_fix(latitude: str, longitude: str) -> str:
    """Check whether `ddmm.mmmm` coordinates are a valid GPS fix; 69696969 means no fix."""
    return f"coalesce(abs({latitude}) <= 9000 AND abs({longitude}) <= 18000, false)"


def decimal_degrees(degrees_minutes: str) -> str:
    """Convert signed `ddmm.mmmm` to decimal degrees, e.g. -6330 to -63.5."""
    magnitude = f"abs(double({degrees_minutes}))"
    return f"(signum({degrees_minutes}) * (floor({magnitude} / 100) + {magnitude} % 100 / 60))"


def to_nanodegrees(longitude: str) -> str:
    """Convert a longitude to integer nanodegrees, wrapped to [-180, 180) degrees."""
    return f"(pmod(floor({longitude} * 1e9 + 0.5D) + {_HALF_TURN}, {FULL_TURN}) - {_HALF_TURN})"


def from_nanodegrees(nanodegrees: str) -> str:
    """Convert nanodegrees to degrees."""
    return f"({nanodegrees} / 1e9)"


def wrap_longitude(longitude: str) -> str:
    """Round a longitude to nine decimal places and wrap it to [-180, 180)."""
    return from_nanodegrees(to_nanodegrees(longitude))


def longitude_difference(start: str, end: str) -> str:
    """Return the shortest signed longitude difference in degrees, positive eastward."""
    delta = f"{to_nanodegrees(end)} - {to_nanodegrees(start)}"
    return from_nanodegrees(
        f"({_HALF_TURN} - pmod({_HALF_TURN} - ({delta}), {FULL_TURN}))"
    )


def unit_vector(latitude: str, longitude: str) -> str:
    """Convert a position to an array of three Cartesian coordinates on the unit sphere."""
    lat = f"radians({latitude})"
    lon = f"radians({longitude})"
    return f"array(cos({lat}) * cos({lon}), cos({lat}) * sin({lon}), sin({lat}))"


def great_circle_weights(start: str, end: str, fraction: str) -> str:
    """Return unnormalized spherical interpolation (slerp) weights at `fraction` along the arc.

    Returns null for identical or antipodal unit vectors, which define no unique great circle.
    """
    diff_norm, sum_norm = (
        f"sqrt({' + '.join(f'pow({start}[{i}] {sign} {end}[{i}], 2)' for i in range(3))})"
        for sign in "-+"
    )
    angle = f"2 * atan2({diff_norm}, {sum_norm})"
    weights = f"array(sin((1 - {fraction}) * {angle}), sin({fraction} * {angle}))"
    return f"if(least({diff_norm}, {sum_norm}) > 1e-12, {weights}, NULL)"


def daylight_hours(timestamp: str, latitude: str) -> str:
    """Return the hours from sunrise to sunset: 0 during polar night, 24 during polar day."""
    year_angle = f"radians(360 * (dayofyear({timestamp}) + 10) / 365)"
    declination = f"radians({number(-AXIAL_TILT_DEGREES)} * cos({year_angle}))"
    cos_hour_angle = f"-tan(radians({latitude})) * tan({declination})"
    return (
        f"CASE WHEN {cos_hour_angle} <= -1 THEN 24D WHEN {cos_hour_angle} >= 1 THEN 0D"
        f" ELSE 2 * degrees(acos({cos_hour_angle})) / 15 END"
    )


def is_daytime(
    timestamp: str, longitude: str, day_length: str, delay_hours: float
) -> str:
    """Check whether a timestamp is between sunrise and sunset, both delayed by `delay_hours`."""
    utc_hour = f"pmod({to_epoch_micros(timestamp)}, 86400000000) / 3.6e9"
    solar_hour = f"pmod({utc_hour} + {longitude} / 15 - {number(delay_hours)}, 24)"
    return f"({day_length} >= 24 OR abs({solar_hour} - 12) < {day_length} / 2)"
