"""The anonymized ``persons`` layout and the field lists derived from it."""

from __future__ import annotations

from pyspark.sql import types as T

# Default policy constants of the workload.
MASK = "****"
INVALID_EMAIL = "****@****"
UNKNOWN_AGE = "[unknown]"
DEFAULT_RADIUS_KM = 10
KM_PER_DEGREE = 111.139

# The 17 persons columns in table order: (name, Spark type, masked, comment).
PERSON_FIELDS: list[tuple[str, T.DataType, bool, str]] = [
    ("gender", T.StringType(), False, "Male, Female or Other"),
    ("country", T.StringType(), False, "Country name"),
    ("city", T.StringType(), False, "City name"),
    ("country_code", T.StringType(), False, "Country code"),
    ("email", T.StringType(), False, "Domain part only (anonymized)"),
    ("birthday", T.StringType(), False, "Age group, for example [30-40]"),
    ("latitude", T.FloatType(), False, "Shifted coordinate"),
    ("longitude", T.FloatType(), False, "Shifted coordinate"),
    ("firstname", T.StringType(), True, "Masked"),
    ("lastname", T.StringType(), True, "Masked"),
    ("phone", T.StringType(), True, "Masked"),
    ("street", T.StringType(), True, "Masked"),
    ("streetName", T.StringType(), True, "Masked"),
    ("buildingNumber", T.StringType(), True, "Masked"),
    ("zipcode", T.StringType(), True, "Masked"),
    ("image", T.StringType(), True, "Masked"),
    ("website", T.StringType(), True, "Masked"),
]

PERSON_COLUMNS = [f[0] for f in PERSON_FIELDS]
MASKED_FIELDS = [f[0] for f in PERSON_FIELDS if f[2]]
NON_MASKED_FIELDS = [f[0] for f in PERSON_FIELDS if not f[2]]
PASS_THROUGH_FIELDS = ["gender", "country", "city", "country_code"]
COORDINATE_FIELDS = ["latitude", "longitude"]

# Fields that the raw source nests under ``address``.
ADDRESS_FIELDS = [
    "street", "streetName", "buildingNumber", "city", "zipcode",
    "country", "country_code", "latitude", "longitude",
]

# Catalog type names and the Spark types they map to.
CATALOG_TYPES: dict[str, T.DataType] = {
    "VARCHAR": T.StringType(),
    "FLOAT": T.FloatType(),
    "INTEGER": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "BIGINT": T.LongType(),
    "BOOLEAN": T.BooleanType(),
}


def field_metadata(comment: str | None, masked: bool) -> dict:
    """Column metadata kept with the schema: a comment and the masking flag."""
    meta: dict = {"is_masked": bool(masked)}
    if comment is not None:
        meta["comment"] = comment
    return meta


def persons_schema() -> T.StructType:
    """The persons table schema; all columns nullable, with metadata."""
    return T.StructType([
        T.StructField(name, dtype, True, field_metadata(comment, masked))
        for name, dtype, masked, comment in PERSON_FIELDS
    ])
