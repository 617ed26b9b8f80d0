"""Coordinate shifts.

Two methods:

``hash_steps`` (the compatible default) reproduces the established rule
``round(x + k * sign * radius_km / 111.139, 6)`` where ``k`` is Python's
``hash`` of the float ``x`` modulo ``radius_km``, the rule older stored
rows were written with.  Note its
weakness: ``k`` goes up to ``radius_km - 1`` steps of ``radius_km / 111.139``
degrees, i.e. up to about 90 km for a 10 km radius, about one value in ten
does not move at all, and the original is one of 19 candidates that can be
tested against the hash.  It is kept so stored tables stay comparable.

``bounded`` shifts by keyed noise spread over ``[-d, d]`` with
``d = radius_km / 111.139``, clamps latitude and wraps longitude.  This is
the documented intent of a 10 km radius.

Both are built-in expressions: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from masque.schemas import KM_PER_DEGREE
from masque.shared import hidden

# The hash of a finite double is its exact rational value modulo the
# Mersenne prime 2**61 - 1, negated for negative values, with -1 mapped to -2.
MERSENNE_61 = (1 << 61) - 1
_TWO_61 = float(1 << 61)
# The fraction is split into 61-bit limbs; after scaling into [2**-100, 2**62)
# four limbs (down to 2**-244) hold every bit of the 53-bit mantissa.
_LIMBS = 4


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def float_hash(x: Column) -> Column:
    """Python's built-in ``hash`` of the float ``x`` (its documented numeric hash).

    Since ``2**61 = 1 (mod P)``, ``|x| mod P`` is the integer part plus the
    successive 61-bit limbs of the fraction.  Limb ``k`` is
    ``floor(fmod(|x| * 2**(61k), 2**61))``: scaling by a power of two and
    ``fmod`` are exact in double arithmetic, and each limb reads ``|x|``
    once, so the expression stays linear in the number of limbs.  Scaling
    by ``2**(61j)`` does not change the residue either, so very small and
    very large magnitudes are first brought into ``[2**-100, 2**62)``.
    NULL for NULL, NaN and infinities.

    The work is unconditional arithmetic (no value inside a CASE branch), so
    Spark evaluates each shared sub-expression once per row.
    """
    raw = F.abs(x.cast("double"))
    lg = F.log2(raw)
    up = F.when((raw > 0) & (raw < F.lit(2.0 ** -100)), F.ceil((F.lit(-100.0) - lg) / 61).cast("double"))
    down = F.when(raw >= F.lit(2.0 ** 61), F.ceil((lg - F.lit(60.0)) / 61).cast("double"))
    shift = (F.coalesce(up, F.lit(0.0)) - F.coalesce(down, F.lit(0.0))) * F.lit(61.0)
    a = raw * F.pow(F.lit(2.0), shift)
    residue = F.pmod(F.floor(a), F.lit(MERSENNE_61))
    for k in range(1, _LIMBS + 1):
        limb = F.floor((a * F.lit(float(2.0 ** (61 * k)))) % F.lit(_TWO_61))
        residue = F.pmod(residue + limb, F.lit(MERSENNE_61))
    negative = x < 0
    sign = F.lit(1) - F.lit(2) * negative.cast("long")
    # Negative values hash to -m, except that -1 is reserved and becomes -2.
    signed = residue * sign - (negative & (residue == 1)).cast("long")
    return signed + F.when(_finite(x), F.lit(0).cast("long"))


def hash_steps(x: Column, radius_km: int = 10) -> Column:
    """Number of ``radius_km / 111.139``-degree steps the hash rule moves ``x`` (0..radius_km-1)."""
    _check_radius(radius_km)
    return F.pmod(float_hash(x), F.lit(radius_km)).cast("int")


def round_half_even(x: Column, places: int) -> Column:
    """``x`` rounded to ``places`` decimals, halves to even, as a double.

    ``rint`` on the scaled value is native arithmetic; it picks the same
    double as Python's ``round`` except when the scaled product falls within
    about 1e-10 of a half, and is far cheaper than Spark's decimal ``round``.
    """
    scale = F.lit(float(10 ** places))
    return F.rint(x * scale) / scale


def key_sign(seed: str, key: list[Column], axis: str) -> Column:
    """+1 or -1 from a hash of the seed, the record key and the axis.

    Deterministic, so a retried task writes the same value; the seed is
    the secret that keeps the sign unpredictable.
    """
    h = F.xxhash64(hidden(str(seed)), *key, F.lit(axis))
    return F.when(F.pmod(h, F.lit(2)) == 0, F.lit(1)).otherwise(F.lit(-1))


def hash_step_shift(x: Column, sign: Column, radius_km: int = 10) -> Column:
    """``round(x + steps * sign * radius_km / 111.139, 6)``; NULL for NULL or NaN."""
    steps = hash_steps(x, radius_km)
    degrees = F.lit(radius_km / KM_PER_DEGREE)
    shifted = x.cast("double") + (steps * sign).cast("double") * degrees
    # NULL (not NaN) for non-finite input, without putting the shift in a CASE branch.
    return round_half_even(shifted, 6) + F.when(_finite(x), F.lit(0.0))


def shift_candidates(x: Column, radius_km: int = 10) -> list[Column]:
    """Both values that ``hash_step_shift`` can give ``x``, upwards first."""
    steps, degrees = hash_steps(x, radius_km), F.lit(radius_km / KM_PER_DEGREE)
    return [round_half_even(x + (steps * sign).cast("double") * degrees, 6) for sign in (1, -1)]


def _unit_noise(seed: str, key: list[Column], axis: str) -> Column:
    """A value in [0, 1) from SHA-256 of seed, key and axis (52 bits)."""
    text = F.concat_ws("|", hidden(str(seed)), *[k.cast("string") for k in key], F.lit(axis))
    bits = F.conv(F.substring(F.sha2(text, 256), 1, 13), 16, 10).cast("double")
    return bits / F.lit(float(1 << 52))


def bounded_shift(x: Column, axis: str, seed: str, key: list[Column], radius_km: float = 10) -> Column:
    """Shift by keyed noise ``u`` with ``|u| <= radius_km / 111.139`` degrees.

    ``u`` depends only on seed, record key and axis, so repeated rows get
    equal shifts.  Latitude is clamped to [-90, 90]; longitude wrapped into
    [-180, 180).  NULL for NULL, NaN or infinite input.
    """
    if radius_km <= 0:
        raise ValueError("radius_km must be positive")
    d = radius_km / KM_PER_DEGREE
    u = (_unit_noise(seed, key, axis) * F.lit(2.0) - F.lit(1.0)) * F.lit(d)
    shifted = x.cast("double") + u
    if axis == "latitude":
        out = F.greatest(F.lit(-90.0), F.least(F.lit(90.0), shifted))
    elif axis == "longitude":
        out = F.pmod(shifted + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    else:
        out = shifted
    return F.when(_finite(x), out)


def _check_radius(radius_km) -> None:
    if not isinstance(radius_km, int) or radius_km < 1:
        raise ValueError("radius_km must be an integer >= 1 for the hash-step method")
