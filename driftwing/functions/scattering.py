"""Light scattering by pure seawater, after Zhang, Hu and He (2009), Optics Express 17, 5698."""

import math

from driftwing.functions.numeric import number, polynomial
from driftwing.functions.seawater import BULK_MODULUS, salinity_series, surface_density

DEPOLARISATION = 0.039
BOLTZMANN = 1.3806503e-23
AVOGADRO = 6.0221417930e23
WATER_MOLAR_MASS = 18e-3

# Derivative of log water activity with respect to salinity, keyed by power of salinity.
ACTIVITY_SLOPE = {
    0: (-5.58651e-4, 2.40452e-7, -3.12165e-9, 2.40808e-11),
    0.5: tuple(1.5 * c for c in (1.79613e-5, -9.9422e-8, 2.08919e-9, -1.39872e-11)),
    1: tuple(2 * c for c in (-2.31065e-6, -1.37674e-9, -1.93316e-11)),
}


def _air_refractive_index(wavelength: float) -> float:
    """Compute the refractive index of air (Ciddor 1996) at a wavelength in nm."""
    wavenumber_squared = (1000 / wavelength) ** 2
    terms = 5792105 / (238.0185 - wavenumber_squared) + 167917 / (
        57.362 - wavenumber_squared
    )
    return 1 + terms / 1e8


def _index_per_salinity(temperature: str, wavelength: float) -> str:
    slope = polynomial(temperature, (1.779e-4 + 0.01155 / wavelength, -1.05e-6, 1.6e-8))
    return f"({slope} * {number(_air_refractive_index(wavelength))})"


def refractive_index(salinity: str, temperature: str, wavelength: float) -> str:
    """Compute the absolute refractive index of seawater (Quan and Fry 1995)."""
    index_at_0c = (
        1.31405 + 15.868 / wavelength - 4382 / wavelength**2 + 1.1455e6 / wavelength**3
    )
    freshwater_index = polynomial(
        temperature, (index_at_0c, -0.00423 / wavelength, -2.02e-6)
    )
    salinity_term = f"{salinity} * {_index_per_salinity(temperature, wavelength)}"
    return f"({freshwater_index} * {number(_air_refractive_index(wavelength))} + {salinity_term})"


def _angular_factor(angle: float) -> float:
    return 1 + math.cos(math.radians(angle)) ** 2 * (1 - DEPOLARISATION) / (
        1 + DEPOLARISATION
    )


def water_scattering(
    salinity: str, temperature: str, index: str, angle: float, wavelength: float
) -> str:
    """Compute volume scattering in 1/(m sr), given the water's `refractive_index`.

    Sums the contributions of density fluctuations and salt concentration fluctuations.
    """
    index_sq = f"({index} * {index})"
    term = f"(({index} - 1 / {index}) / 3)"
    density_derivative = (
        f"(({index_sq} - 1) * (1 + 2 / 3 * ({index_sq} + 2) * {term} * {term}))"
    )
    compressibility = (
        f"(1e-5 / {salinity_series(salinity, temperature, BULK_MODULUS[0])})"
    )
    density_term = (
        f"{number(BOLTZMANN / 2)} * ({temperature} + 273.15D) * {compressibility}"
        f" * {density_derivative} * {density_derivative}"
    )
    slope = _index_per_salinity(temperature, wavelength)
    concentration_term = (
        f"{number(-2 * WATER_MOLAR_MASS / AVOGADRO)} * {index_sq} * {salinity} * {slope} * {slope}"
        f" / {surface_density(salinity, temperature)}"
        f" / {salinity_series(salinity, temperature, ACTIVITY_SLOPE)}"
    )
    anisotropy = (6 + 6 * DEPOLARISATION) / (6 - 7 * DEPOLARISATION)
    factor = math.pi**2 / (wavelength * 1e-9) ** 4 * anisotropy * _angular_factor(angle)
    return f"({number(factor)} * ({density_term} + {concentration_term}))"


def water_backscatter_ratio(angle: float) -> float:
    """Return the ratio of water's backscattering (half its total) to volume scattering at `angle`."""
    return (
        4
        * math.pi
        / 3
        * (2 + DEPOLARISATION)
        / (1 + DEPOLARISATION)
        / _angular_factor(angle)
    )
