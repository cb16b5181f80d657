"""Seawater formulas as DuckDB expressions, in the form given in the original papers.

They use the columns `s` for salinity, `t` for temperature and `p` for pressure in decibars.
"""

from driftwing.operators.sql import polynomial


def _temperature_polynomial(*coefficients: float) -> str:
    return polynomial("t", *coefficients)


SURFACE_DENSITY = f"""(
    {_temperature_polynomial(999.842594, 6.793952e-2, -9.095290e-3, 1.001685e-4, -1.120083e-6, 6.536332e-9)}
    + {_temperature_polynomial(8.24493e-1, -4.0899e-3, 7.6438e-5, -8.2467e-7, 5.3875e-9)} * s
    + {_temperature_polynomial(-5.72466e-3, 1.0227e-4, -1.6546e-6)} * pow(s, 1.5) + 4.8314e-4 * s * s)"""

SURFACE_MODULUS = f"""(
    {_temperature_polynomial(19652.21, 148.4206, -2.327105, 1.360477e-2, -5.155288e-5)}
    + {_temperature_polynomial(54.6746, -0.603459, 1.09987e-2, -6.1670e-5)} * s
    + {_temperature_polynomial(7.944e-2, 1.6483e-2, -5.3009e-4)} * pow(s, 1.5))"""

DENSITY = f"""({SURFACE_DENSITY} / (1 - p / 10 / ({SURFACE_MODULUS}
    + ({_temperature_polynomial(3.239908, 1.43713e-3, 1.16092e-4, -5.77905e-7)}
       + {_temperature_polynomial(2.2838e-3, -1.0981e-5, -1.6078e-6)} * s + 1.91075e-4 * pow(s, 1.5)) * p / 10
    + ({_temperature_polynomial(8.50935e-5, -6.12293e-6, 5.2787e-8)}
       + {_temperature_polynomial(-9.9348e-7, 2.0816e-8, 9.1697e-10)} * s) * p * p / 100)))"""

SOUND_SPEED = f"""(
    {_temperature_polynomial(1402.388, 5.03711, -5.80852e-2, 3.3420e-4, -1.47800e-6, 3.1464e-9)}
    + {_temperature_polynomial(0.153563, 6.8982e-4, -8.1788e-6, 1.3621e-7, -6.1185e-10)} * p / 10
    + {_temperature_polynomial(3.1260e-5, -1.7107e-6, 2.5974e-8, -2.5335e-10, 1.0405e-12)} * pow(p / 10, 2)
    + {_temperature_polynomial(-9.7729e-9, 3.8504e-10, -2.3643e-12)} * pow(p / 10, 3)
    + s * ({_temperature_polynomial(1.389, -1.262e-2, 7.164e-5, 2.006e-6, -3.21e-8)}
           + {_temperature_polynomial(9.4742e-5, -1.2580e-5, -6.4885e-8, 1.0507e-8, -2.0122e-10)} * p / 10
           + {_temperature_polynomial(-3.9064e-7, 9.1041e-9, -1.6002e-10, 7.988e-12)} * pow(p / 10, 2)
           + {_temperature_polynomial(1.100e-10, 6.649e-12, -3.389e-13)} * pow(p / 10, 3))
    + pow(s, 1.5) * ({_temperature_polynomial(-1.922e-2, -4.42e-5)} + {_temperature_polynomial(7.3637e-5, 1.7945e-7)} * p / 10)
    + s * s * (1.727e-3 - 7.9836e-6 * p / 10))"""

# CONDUCTIVITY_RATIO corrects the raw ratio `r`; SALINITY reads the corrected ratio from `rt`.
CONDUCTIVITY_RATIO = f"""(
    r / {_temperature_polynomial(0.6766097, 2.00564e-2, 1.104259e-4, -6.9698e-7, 1.0031e-9)}
      / (1 + p * (2.070e-5 - 6.370e-10 * p + 3.989e-15 * p * p)
             / (1 + 3.426e-2 * t + 4.464e-4 * t * t + (4.215e-1 - 3.107e-3 * t) * r)))"""
SALINITY = f"""(
    {polynomial("pow(rt, 0.5)", 0.0080, -0.1692, 25.3851, 14.0941, -7.0261, 2.7081)}
    + (t - 15) / (1 + 0.0162 * (t - 15))
      * {polynomial("pow(rt, 0.5)", 0.0005, -0.0056, -0.0066, -0.0375, 0.0636, -0.0144)})"""

LAPSE_RATE = """(
    (((-2.1687e-16 * t + 1.8676e-14) * t - 4.6206e-13) * p
     + (2.7759e-12 * t - 1.1351e-10) * (s - 35)
     + ((-5.4481e-14 * t + 8.733e-12) * t - 6.7795e-10) * t + 1.8741e-8) * p
    + (-4.2393e-8 * t + 1.8932e-6) * (s - 35)
    + ((6.6228e-10 * t - 6.836e-8) * t + 8.5258e-6) * t + 3.5803e-5)"""

_AIR_REFRACTIVE_INDEX = (
    "(1 + (5792105 / (238.0185 - 1 / 0.49) + 167917 / (57.362 - 1 / 0.49)) / 1e8)"
)
_REFRACTIVE_INDEX = f"""({_AIR_REFRACTIVE_INDEX} * (1.31405 + {_temperature_polynomial(1.779e-4, -1.05e-6, 1.6e-8)} * s - 2.02e-6 * t * t
    + (15.868 + 0.01155 * s - 0.00423 * t) / 700 - 4382 / 49e4 + 1.1455e6 / 343e6))"""
_ACTIVITY = f"""({_temperature_polynomial(-5.58651e-4, 2.40452e-7, -3.12165e-9, 2.40808e-11)}
    + 1.5 * {_temperature_polynomial(1.79613e-5, -9.9422e-8, 2.08919e-9, -1.39872e-11)} * pow(s, 0.5)
    + 2 * {_temperature_polynomial(-2.31065e-6, -1.37674e-9, -1.93316e-11)} * s)"""

# Volume scattering of pure seawater at 124 degrees and 700 nm.
WATER_SCATTERING = f"""(
    pi() * pi() * pow(700e-9, -4) * (6 + 6 * 0.039) / (6 - 7 * 0.039)
    * (1 + pow(cos(radians(124)), 2) * (1 - 0.039) / (1 + 0.039))
    * (1.3806503e-23 * (t + 273.15) / 2 * 1e-5 / {SURFACE_MODULUS}
       * pow((pow({_REFRACTIVE_INDEX}, 2) - 1)
             * (1 + 2 / 3 * (pow({_REFRACTIVE_INDEX}, 2) + 2) * pow({_REFRACTIVE_INDEX} / 3 - 1 / 3 / {_REFRACTIVE_INDEX}, 2)), 2)
       - 2 * pow({_REFRACTIVE_INDEX}, 2) * s * 18e-3
         * pow(({_temperature_polynomial(1.779e-4, -1.05e-6, 1.6e-8)} + 0.01155 / 700) * {_AIR_REFRACTIVE_INDEX}, 2)
         / {SURFACE_DENSITY} / {_ACTIVITY} / 6.022141793e23))"""
