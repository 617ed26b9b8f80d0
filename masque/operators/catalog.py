"""The field catalog: masking flags and declared order drive projections.

The catalog is small metadata (one row per declared field).  Deriving a
schema or a column list from it collects that metadata to the driver; the
data itself is never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masque.schemas import CATALOG_TYPES, field_metadata

LISTS = ["all", "masked", "non_masked"]


def _masked(col="is_masked"):
    return F.coalesce(F.col(col), F.lit(False))


def sensitivity_lists(catalog: DataFrame) -> DataFrame:
    """Per table: the all, masked and non-masked field lists, numbered in declared order."""
    tagged = catalog.select("table_name", "position", "field_name", _masked().alias("masked"))
    member = F.array(
        F.lit("all"),
        F.when(F.col("masked"), F.lit("masked")).otherwise(F.lit("non_masked")))
    rows = tagged.select("table_name", "position", "field_name", F.explode(member).alias("list_name"))
    w = Window.partitionBy("table_name", "list_name").orderBy("position", "field_name")
    return rows.select("table_name", "list_name", F.row_number().over(w).cast("int").alias("ordinal"),
                       "field_name")


def catalog_fields(catalog: DataFrame, table: str) -> list[tuple[str, str, bool, str | None]]:
    """``(field_name, data_type, is_masked, description)`` of ``table`` in position order."""
    rows = (catalog.where(F.col("table_name") == F.lit(table))
            .select("position", "field_name", "data_type", _masked().alias("masked"), "description")
            .orderBy("position").collect())
    return [(r.field_name, r.data_type, bool(r.masked), r.description) for r in rows]


def catalog_schema(catalog: DataFrame, table: str) -> T.StructType:
    """The Spark schema of ``table``: catalog types, all nullable, comments and flags as metadata."""
    fields = []
    for name, dtype, masked, comment in catalog_fields(catalog, table):
        spark_type = CATALOG_TYPES.get(str(dtype).upper())
        if spark_type is None:
            raise ValueError(f"unsupported catalog type {dtype!r} for {table}.{name}")
        fields.append(T.StructField(name, spark_type, True, field_metadata(comment, masked)))
    return T.StructType(fields)


def select_by_sensitivity(df: DataFrame, catalog: DataFrame, table: str, masked: bool = False) -> DataFrame:
    """Project ``df`` to the catalog's masked (or non-masked) fields of ``table``, in declared order."""
    names = [name for name, _, m, _ in catalog_fields(catalog, table) if m == masked]
    return df.select(*names)


def describe_schema(schema: T.StructType) -> list[tuple]:
    """``(position, column_name, data_type, nullable, is_masked, comment)`` per column."""
    return [(i + 1, f.name, f.dataType.simpleString(), f.nullable,
             bool(f.metadata.get("is_masked", False)), f.metadata.get("comment"))
            for i, f in enumerate(schema.fields)]


DESCRIBE_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("nullable", T.BooleanType()),
    T.StructField("is_masked", T.BooleanType()),
    T.StructField("comment", T.StringType()),
])
