"""Science pipeline settings: thresholds, window sizes and factory calibration constants."""

from ast import literal_eval
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace

from driftwing.plans.science import optics, physics


@dataclass(frozen=True)
class ScienceSettings:
    """Cleaning settings per variable. The `profile_*` fields are passed to `horizontal_outliers`."""

    temperature: physics.PhysicsCleaning = physics.PHYSICS_CLEANING["temp_qc"]
    salinity: physics.PhysicsCleaning = physics.PHYSICS_CLEANING["salt_qc"]
    profile_multiplier: float = physics.PROFILE_MULTIPLIER
    profile_fraction: float = physics.PROFILE_FRACTION
    backscatter: optics.BackscatterSensor = optics.BACKSCATTER
    fluorescence: optics.OpticalSensor = optics.FLUORESCENCE


SettingsOverrides = Mapping[str, str] | ScienceSettings | None


def _apply_override(config, path: list[str], raw_value: str):
    name, *rest = path
    if not is_dataclass(config) or name not in {field.name for field in fields(config)}:
        raise ValueError(f"There is no science setting {name!r}")
    current = getattr(config, name)
    if rest:
        return replace(config, **{name: _apply_override(current, rest, raw_value)})
    return replace(
        config,
        **{
            name: (
                raw_value if isinstance(current, str) else literal_eval(str(raw_value))
            )
        },
    )


def science_settings(overrides: SettingsOverrides) -> ScienceSettings:
    """Given settings, or the defaults with changes such as `{"salinity.spike_window": "7"}`."""
    if isinstance(overrides, ScienceSettings):
        return overrides
    settings = ScienceSettings()
    for path, raw_value in (overrides or {}).items():
        settings = _apply_override(settings, path.split("."), raw_value)
    return settings
