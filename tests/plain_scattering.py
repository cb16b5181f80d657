"""Pure-Python reference implementation of seawater scattering (Zhang, Hu and He 2009).

It shares no code with the library and evaluates the library's analytical derivatives and integrals
numerically. Coefficients come from the papers cited in each function.
"""

from collections.abc import Callable
from math import cos, pi, radians, sin

DEPOLARISATION = 0.039
BOLTZMANN = 1.380649e-23
AVOGADRO = 6.02214076e23
WATER_KG_PER_MOLE = 0.018


def refractive_index(s: float, t: float, nm: float) -> float:
    """Return seawater's refractive index (Quan and Fry 1995) times that of air (Ciddor 1996)."""
    wavenumber = 1000 / nm
    n_air = (
        1
        + 0.05792105 / (238.0185 - wavenumber**2)
        + 0.00167917 / (57.362 - wavenumber**2)
    )
    n_water = 1.31405 + (1.779e-4 - 1.05e-6 * t + 1.6e-8 * t**2) * s - 2.02e-6 * t**2
    dispersion = (
        (15.868 + 0.01155 * s - 0.00423 * t) / nm - 4382 / nm**2 + 1.1455e6 / nm**3
    )
    return (n_water + dispersion) * n_air


def density(s: float, t: float) -> float:
    """Return seawater density at the surface in kg/m^3 (UNESCO 1981)."""
    pure_water = 999.842594 + 6.793952e-2 * t - 9.09529e-3 * t**2 + 1.001685e-4 * t**3
    pure_water += -1.120083e-6 * t**4 + 6.536332e-9 * t**5
    a = (
        0.824493
        - 4.0899e-3 * t
        + 7.6438e-5 * t**2
        - 8.2467e-7 * t**3
        + 5.3875e-9 * t**4
    )
    b = -5.72466e-3 + 1.0227e-4 * t - 1.6546e-6 * t**2
    return pure_water + a * s + b * s**1.5 + 4.8314e-4 * s**2


def compressibility(s: float, t: float) -> float:
    """Return compressibility in 1/Pa from the surface secant bulk modulus (Millero et al. 1980)."""
    pure_water = (
        19652.21
        + 148.4206 * t
        - 2.327105 * t**2
        + 1.360477e-2 * t**3
        - 5.155288e-5 * t**4
    )
    a = 54.6746 - 0.603459 * t + 1.09987e-2 * t**2 - 6.167e-5 * t**3
    b = 7.944e-2 + 1.6483e-2 * t - 5.3009e-4 * t**2
    return 1e-5 / (pure_water + a * s + b * s**1.5)


def log_water_activity(s: float, t: float) -> float:
    """Return log water activity using Zhang, Hu and He's fit to Millero and Leung's (1976) data."""
    a = -5.58651e-4 + 2.40452e-7 * t - 3.12165e-9 * t**2 + 2.40808e-11 * t**3
    b = 1.79613e-5 - 9.9422e-8 * t + 2.08919e-9 * t**2 - 1.39872e-11 * t**3
    c = -2.31065e-6 - 1.37674e-9 * t - 1.93316e-11 * t**2
    return a * s + b * s**1.5 + c * s**2


def slope(func: Callable[[float], float], x: float, step: float = 1e-6) -> float:
    return (func(x + step) - func(x)) / step


def volume_scattering(s: float, t: float, angle: float, nm: float) -> float:
    """Return volume scattering in 1/(m sr) at salinity `s`, temperature `t` and `angle` degrees."""
    n = refractive_index(s, t, nm)
    density_derivative = (n**2 - 1) * (
        1 + 2 / 3 * (n**2 + 2) * ((n**2 - 1) / (3 * n)) ** 2
    )
    density_term = (
        density_derivative**2 * BOLTZMANN * (t + 273.15) * compressibility(s, t)
    )
    salinity_derivative = slope(lambda x: refractive_index(x, t, nm) ** 2, s)
    molecular_volume = WATER_KG_PER_MOLE / AVOGADRO / density(s, t)
    salinity_term = (
        salinity_derivative**2
        * molecular_volume
        * s
        / -slope(lambda x: log_water_activity(x, t), s)
    )
    cabannes = (6 + 6 * DEPOLARISATION) / (6 - 7 * DEPOLARISATION)
    beta_90 = pi**2 / (2 * (nm * 1e-9) ** 4) * (density_term + salinity_term) * cabannes
    return beta_90 * (
        1 + (1 - DEPOLARISATION) / (1 + DEPOLARISATION) * cos(radians(angle)) ** 2
    )


def backscattering(s: float, t: float, nm: float, n_steps: int = 900) -> float:
    """Integrate volume scattering over the backward hemisphere by the midpoint rule, in 1/m."""
    angles = (90 + 90 * (i + 0.5) / n_steps for i in range(n_steps))
    total = sum(
        volume_scattering(s, t, angle, nm) * sin(radians(angle)) for angle in angles
    )
    return 2 * pi * total * radians(90 / n_steps)
