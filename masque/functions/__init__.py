"""Column rules: each takes and returns a ``pyspark.sql.Column``.

All rules are built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from masque.functions.age import age_band, age_years, band_label, parse_birthday
from masque.functions.email import email_domain
from masque.functions.jitter import (
    bounded_shift,
    float_hash,
    hash_step_shift,
    hash_steps,
    key_sign,
)
from masque.functions.share import share_percent

__all__ = [
    "age_band", "age_years", "band_label", "parse_birthday", "email_domain",
    "bounded_shift", "float_hash", "hash_step_shift", "hash_steps", "key_sign",
    "share_percent",
]
