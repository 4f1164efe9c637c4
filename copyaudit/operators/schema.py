"""Schema-level checks: column alignment, kept timestamps and type drift.

Alignment and roles read only the two schemas (a handful of rows, one per
column). Type drift also scans the source once, in a single aggregate, to
count values that do not survive a conversion to the target type.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copyaudit.functions.types import TIMESTAMPS, col, dedupe, field_map, same_family

ALIGNMENT_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()), T.StructField("source_type", T.StringType()),
    T.StructField("target_type", T.StringType()), T.StructField("same_family", T.BooleanType())])

ROLES_SCHEMA = T.StructType([
    T.StructField("side", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()), T.StructField("kept", T.BooleanType())])

DRIFT_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()), T.StructField("source_type", T.StringType()),
    T.StructField("target_type", T.StringType()), T.StructField("same_type", T.BooleanType()),
    T.StructField("lossy_values", T.LongType())])


def schema_alignment(spark: SparkSession, source: DataFrame, target: DataFrame) -> DataFrame:
    """One row per column name on either side with both type names and whether their families agree."""
    s, t = field_map(source), field_map(target)
    rows = []
    for name in dedupe([f.name for f in source.schema.fields] + [f.name for f in target.schema.fields]):
        a, b = s.get(name.lower()), t.get(name.lower())
        rows.append((name, a.dataType.simpleString() if a else None, b.dataType.simpleString() if b else None,
                     bool(a and b and same_family(a.dataType, b.dataType))))
    return spark.createDataFrame(rows, ALIGNMENT_SCHEMA)


def column_roles_by_type(spark: SparkSession, sides: Mapping[str, DataFrame], keep: Iterable[str]) -> DataFrame:
    """Each column of each side with its type and whether timestamp dropping keeps it."""
    kept = {k.lower() for k in keep}
    rows = [(side, f.name, f.dataType.simpleString(),
             not (isinstance(f.dataType, TIMESTAMPS) and f.name.lower() not in kept))
            for side, df in sides.items() for f in df.schema.fields]
    return spark.createDataFrame(rows, ROLES_SCHEMA)


def _convertible(df: DataFrame, name: str, source_type: T.DataType, target_type: T.DataType) -> bool:
    try:
        df.select(col(name).try_cast(target_type).try_cast(source_type)).schema
        return True
    except AnalysisException:
        return False


def type_drift(spark: SparkSession, source: DataFrame, target: DataFrame) -> DataFrame:
    """Columns on both sides with their types and the number of non-NULL source values that do not
    survive conversion to the target type and back (NULL when no conversion exists)."""
    t = field_map(target)
    rows, checks = [], []
    for f in source.schema.fields:
        other = t.get(f.name.lower())
        if other is None:
            continue
        same = f.dataType == other.dataType
        rows.append((f.name, f.dataType.simpleString(), other.dataType.simpleString(), same))
        if same:
            checks.append(F.lit(0).cast("bigint"))
        elif _convertible(source, f.name, f.dataType, other.dataType):
            c = col(f.name)
            back = c.try_cast(other.dataType).try_cast(f.dataType)
            checks.append(F.count_if(c.isNotNull() & ~back.eqNullSafe(c)).cast("bigint"))
        else:
            checks.append(F.lit(None).cast("bigint"))
    meta = spark.createDataFrame(rows, T.StructType(DRIFT_SCHEMA.fields[:4]))
    if not rows:
        return meta.withColumn("lossy_values", F.lit(None).cast("bigint"))
    counts = source.agg(*[c.alias(f"c{i}") for i, c in enumerate(checks)])
    stacked = counts.select(F.inline(F.array(*[
        F.struct(F.lit(r[0]).alias("column_name"), F.col(f"c{i}").alias("lossy_values"))
        for i, r in enumerate(rows)])))
    return meta.join(F.broadcast(stacked), "column_name").select(*DRIFT_SCHEMA.fieldNames())
