"""Column expressions for gas readings: numeric cells, units and molar conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chamberflux.functions.text import trim_ws

# Ideal-gas molar volume at 25 °C and 1 atm, in L/mol: R (L·atm/K/mol) × T (K) / P (atm).
GAS_CONSTANT = 0.082057366080960
TEMPERATURE_K = 298.15
PRESSURE_ATM = 1
MOLAR_VOLUME = GAS_CONSTANT * TEMPERATURE_K / PRESSURE_ATM

# Fraction of one part per million and per billion.
UNIT_SCALE = {"ppm": 1e-6, "ppb": 1e-9}

# Flux is reported in ng, masses are in g.
NANO = 1e9

# A plain decimal: optional sign, digits with at most one point, optional exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Special values, any case, optionally signed.
_SPECIAL = r"^(?i)[+-]?(nan|inf|infinity)$"


def parse_reading(raw: Column) -> Column:
    """Parse one gas cell to a double; anything that is not a number gives null.

    Accepts plain decimals and NaN / inf / infinity in any case. Rejects the
    forms a bare cast would let through, such as ``1.5d`` or hexadecimal.
    """
    cell = trim_ws(raw)
    lower = F.lower(cell)
    special = (
        F.when(lower.rlike(r"^[+-]?nan$"), F.lit(float("nan")))
        .when(lower.rlike(r"^-inf(inity)?$"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return (
        F.when(cell.rlike(_DECIMAL), cell.try_cast("double"))
        .when(cell.rlike(_SPECIAL), special)
        .otherwise(F.lit(None).cast("double"))
    )


def detect_unit(header: Column) -> Column:
    """Unit of a gas column from its header: ppm, then ppb, then 'Conc' (ppm)."""
    return (
        F.when(header.contains("ppm"), F.lit("ppm"))
        .when(header.contains("ppb"), F.lit("ppb"))
        .when(header.contains("Conc"), F.lit("ppm"))
    )


def unit_scale(unit: Column) -> Column:
    """Multiplier that turns a reading in ``unit`` into a mole fraction."""
    return F.when(unit == "ppm", F.lit(UNIT_SCALE["ppm"])).when(unit == "ppb", F.lit(UNIT_SCALE["ppb"]))


def molar_concentration(value: Column, unit: Column) -> Column:
    """Reading in ppm or ppb to mol/L, as value × scale / molar volume."""
    return value * unit_scale(unit) / F.lit(MOLAR_VOLUME)


def flux(concentration: Column, flow_rate: Column, area: Column, molar_mass: Column) -> Column:
    """Surface flux in ng·m⁻²·min⁻¹ from mol/L, L/min, m² and g/mol.

    The operations run left to right in this order so that results are
    bit-for-bit stable.
    """
    return concentration * flow_rate / area * molar_mass * F.lit(NANO)
