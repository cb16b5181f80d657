"""Seawater properties from Fofonoff and Millard (1983), UNESCO Technical Paper 44.

Inputs are practical salinity, temperature in degrees Celsius and pressure in decibars. Arguments
are repeated many times in the generated SQL, so pass columns rather than long expressions. Unless
noted otherwise, each tuple holds the published coefficients of a polynomial in temperature,
constant term first.
"""

from driftwing.functions.numeric import number, polynomial

# PSS-78. The two salinity series are in the square root of the corrected conductivity ratio.
STANDARD_CONDUCTIVITY = 4.2914
STANDARD_RATIO = (0.6766097, 2.00564e-2, 1.104259e-4, -6.9698e-7, 1.0031e-9)
SALINITY_AT_15 = (0.0080, -0.1692, 25.3851, 14.0941, -7.0261, 2.7081)
SALINITY_SHIFT = (0.0005, -0.0056, -0.0066, -0.0375, 0.0636, -0.0144)

# EOS-80 surface density, keyed by power of salinity.
SURFACE_DENSITY = {
    0: (999.842594, 6.793952e-2, -9.095290e-3, 1.001685e-4, -1.120083e-6, 6.536332e-9),
    1: (8.24493e-1, -4.0899e-3, 7.6438e-5, -8.2467e-7, 5.3875e-9),
    1.5: (-5.72466e-3, 1.0227e-4, -1.6546e-6),
    2: (4.8314e-4,),
}

# EOS-80 secant bulk modulus in bars, indexed by power of pressure in bars, then of salinity.
BULK_MODULUS = (
    {
        0: (19652.21, 148.4206, -2.327105, 1.360477e-2, -5.155288e-5),
        1: (54.6746, -0.603459, 1.09987e-2, -6.1670e-5),
        1.5: (7.944e-2, 1.6483e-2, -5.3009e-4),
    },
    {
        0: (3.239908, 1.43713e-3, 1.16092e-4, -5.77905e-7),
        1: (2.2838e-3, -1.0981e-5, -1.6078e-6),
        1.5: (1.91075e-4,),
    },
    {
        0: (8.50935e-5, -6.12293e-6, 5.2787e-8),
        1: (-9.9348e-7, 2.0816e-8, 9.1697e-10),
    },
)

# Sound speed from Chen and Millero (1977), in the same layout as the bulk modulus.
SOUND_SPEED = (
    {
        0: (1402.388, 5.03711, -5.80852e-2, 3.3420e-4, -1.47800e-6, 3.1464e-9),
        1: (1.389, -1.262e-2, 7.164e-5, 2.006e-6, -3.21e-8),
        1.5: (-1.922e-2, -4.42e-5),
        2: (1.727e-3,),
    },
    {
        0: (0.153563, 6.8982e-4, -8.1788e-6, 1.3621e-7, -6.1185e-10),
        1: (9.4742e-5, -1.2580e-5, -6.4885e-8, 1.0507e-8, -2.0122e-10),
        1.5: (7.3637e-5, 1.7945e-7),
        2: (-7.9836e-6,),
    },
    {
        0: (3.1260e-5, -1.7107e-6, 2.5974e-8, -2.5335e-10, 1.0405e-12),
        1: (-3.9064e-7, 9.1041e-9, -1.6002e-10, 7.988e-12),
    },
    {
        0: (-9.7729e-9, 3.8504e-10, -2.3643e-12),
        1: (1.100e-10, 6.649e-12, -3.389e-13),
    },
)

# Adiabatic lapse rate from Bryden (1973), indexed by power of pressure, then of (salinity - 35).
LAPSE_RATE = (
    {0: (3.5803e-5, 8.5258e-6, -6.836e-8, 6.6228e-10), 1: (1.8932e-6, -4.2393e-8)},
    {0: (1.8741e-8, -6.7795e-10, 8.733e-12, -5.4481e-14), 1: (-1.1351e-10, 2.7759e-12)},
    {0: (-4.6206e-13, 1.8676e-14, -2.1687e-16)},
)

# Log oxygen solubility from Garcia and Gordon (1992), as polynomials in their scaled temperature.
OXYGEN_SOLUBILITY = {
    0: (2.00907, 3.22014, 4.0501, 4.94457, -0.256847, 3.88767),
    1: (-0.00624523, -0.00737614, -0.010341, -0.00817083),
    2: (-4.88682e-7,),
}
OXYGEN_MICROMOLES_PER_ML = 44.66


def salinity_series(salinity: str, temperature: str, terms: dict) -> str:
    """Sum the powers of salinity, each weighted by its polynomial in temperature."""
    s = f"double({salinity})"
    powers = {0: "1", 0.5: f"sqrt({s})", 1: s, 1.5: f"{s} * sqrt({s})", 2: f"{s} * {s}"}
    parts = (
        f"{polynomial(temperature, terms[power])} * {powers[power]}" for power in terms
    )
    return f"({' + '.join(parts)})"


def _pressure_series(
    salinity: str, temperature: str, pressure: str, terms: tuple
) -> str:
    return polynomial(
        pressure, [salinity_series(salinity, temperature, term) for term in terms]
    )


def conductivity_ratio(conductivity: str, temperature: str, pressure: str) -> str:
    """Compute the pressure-corrected conductivity ratio from conductivity in S/m.

    The reference is standard seawater at the same temperature.
    """
    ratio = f"({conductivity} / {number(STANDARD_CONDUCTIVITY)})"
    numerator = polynomial(pressure, (0, 2.070e-5, -6.370e-10, 3.989e-15))
    denominator = (
        f"{polynomial(temperature, (1, 3.426e-2, 4.464e-4))}"
        f" + {polynomial(temperature, (4.215e-1, -3.107e-3))} * {ratio}"
    )
    standard_ratio = polynomial(temperature, STANDARD_RATIO)
    return f"try_divide({ratio}, (1 + try_divide({numerator}, {denominator})) * {standard_ratio})"


def practical_salinity(ratio: str, temperature: str) -> str:
    """Compute PSS-78 salinity from `conductivity_ratio`; the scale is valid from 2 to 42."""
    root = f"sqrt({ratio})"
    delta_t = f"({temperature} - 15D)"
    weight = f"try_divide({delta_t}, 1 + 0.0162D * {delta_t})"
    return f"({polynomial(root, SALINITY_AT_15)} + {weight} * {polynomial(root, SALINITY_SHIFT)})"


def surface_density(salinity: str, temperature: str) -> str:
    """Compute density in kg/m3 at atmospheric pressure."""
    return salinity_series(salinity, temperature, SURFACE_DENSITY)


def density(salinity: str, temperature: str, pressure: str) -> str:
    """Compute in-situ density in kg/m3."""
    pressure_bar = f"({pressure} / 10D)"
    modulus = _pressure_series(salinity, temperature, pressure_bar, BULK_MODULUS)
    compression = f"1 - try_divide({pressure_bar}, {modulus})"
    return f"try_divide({surface_density(salinity, temperature)}, {compression})"


def sound_speed(salinity: str, temperature: str, pressure: str) -> str:
    """Compute the speed of sound in m/s."""
    return _pressure_series(salinity, temperature, f"({pressure} / 10D)", SOUND_SPEED)


def lapse_rate(salinity: str, temperature: str, pressure: str) -> str:
    """Compute the adiabatic lapse rate in degrees Celsius per decibar."""
    return _pressure_series(f"{salinity} - 35D", temperature, pressure, LAPSE_RATE)


def depth_from_pressure(pressure: str, latitude: str) -> str:
    """Convert pressure to depth in meters (Saunders 1981)."""
    meters_per_dbar = f"(1 - 0.00592D - 0.00525D * pow(sin(radians({latitude})), 2))"
    return f"({meters_per_dbar} * {pressure} - 2.21e-6 * {pressure} * {pressure})"


def oxygen_temperature(temperature: str) -> str:
    """Compute the scaled temperature used by `oxygen_solubility`."""
    return f"ln(try_divide(298.15D - {temperature}, 273.15D + {temperature}))"


def oxygen_solubility(salinity: str, scaled_temperature: str) -> str:
    """Compute the oxygen concentration in mL/L for water in equilibrium with air."""
    return f"exp({salinity_series(salinity, scaled_temperature, OXYGEN_SOLUBILITY)})"
