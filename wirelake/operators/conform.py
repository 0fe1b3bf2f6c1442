"""Conforming rows to a warehouse schema: field renames, kept nesting, required columns.

Warehouse columns cannot start with a digit, so precipitation fields ``1h_mm``/``3h_mm``
become ``mm_1h``/``mm_3h`` -- in the data, not only in the schema. Structs stay structs and
arrays stay arrays (the renamed type is applied with one positional cast). Rows with a null
required column go to the rejects side instead of failing the load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

# Field names the warehouse does not accept, and their replacements.
WAREHOUSE_RENAMES = {"1h_mm": "mm_1h", "3h_mm": "mm_3h"}


def renamed_type(dt: DataType, renames: Mapping[str, str]) -> DataType:
    """``dt`` with nested struct fields renamed (positions and types unchanged)."""
    if isinstance(dt, StructType):
        return StructType(
            [StructField(renames.get(f.name, f.name), renamed_type(f.dataType, renames), f.nullable) for f in dt.fields]
        )
    if isinstance(dt, ArrayType):
        return ArrayType(renamed_type(dt.elementType, renames), dt.containsNull)
    if isinstance(dt, MapType):
        return MapType(dt.keyType, renamed_type(dt.valueType, renames), dt.valueContainsNull)
    return dt


def conform(
    df: DataFrame,
    required: Sequence[str],
    renames: Mapping[str, str] = WAREHOUSE_RENAMES,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into conformed rows and rejects (rows with a null ``required`` column).

    Rejects keep their original columns plus ``reason`` naming the first null column.
    """
    cols = []
    for f in df.schema.fields:
        target = renamed_type(f.dataType, renames)
        name = renames.get(f.name, f.name)
        c = F.col(f"`{f.name}`")
        cols.append((c.cast(target) if target != f.dataType else c).alias(name))
    reason = None
    for r in required:
        cond = F.col(r).isNull()
        reason = F.when(cond, F.lit(f"missing_{r}")) if reason is None else reason.when(cond, F.lit(f"missing_{r}"))
    if reason is None:
        return df.select(*cols), df.limit(0).withColumn("reason", F.lit(None).cast("string"))
    tagged = df.withColumn("_reason", reason)
    good = tagged.where(F.col("_reason").isNull()).select(*cols)
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad
