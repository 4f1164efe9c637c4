"""Configured comparison cases: parsing, validation and the column roles of each case.

Cases arrive as raw rows (one per configuration element, text as written).
Parsing is a Spark job over those rows; turning a parsed case into a
:class:`~copyaudit.operators.comparison.Comparison` happens on the driver
because it only builds plans (the case list is configuration, a few rows).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copyaudit.functions.types import TIMESTAMPS, field_map
from copyaudit.operators.comparison import Comparison, ReconcileError
from copyaudit.operators.prepare import drop_columns, filter_rows, rename_columns
from copyaudit.sources.tables import as_date, read_query, substitute_day

DAY_TOKEN = "fordtreplacement"

CASE_SCHEMA = T.StructType([
    T.StructField("case_name", T.StringType()), T.StructField("position", T.IntegerType()),
    T.StructField("source_sql", T.StringType()), T.StructField("drop_columns", T.ArrayType(T.StringType())),
    T.StructField("target_table", T.StringType()), T.StructField("target_filter", T.StringType()),
    T.StructField("renames", T.MapType(T.StringType(), T.StringType())),
    T.StructField("keys", T.ArrayType(T.StringType())), T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("ignore", T.ArrayType(T.StringType())), T.StructField("focus", T.StringType()),
    T.StructField("valid", T.BooleanType()), T.StructField("error", T.StringType())])


def _items(c: F.Column, lower: bool) -> F.Column:
    parts = F.filter(F.split(F.regexp_replace(c, " ", ""), ","), lambda x: x != "")
    return F.transform(parts, F.lower) if lower else parts


def parse_cases(raw: DataFrame, day: str | _dt.date | None, token: str = DAY_TOKEN) -> DataFrame:
    """One clean case per name (the highest position wins), with the run day substituted.

    Lists lose all spaces and empty items; keys, fields and ignore names are
    lower-cased. Renames map each odd item (target name) to the next
    (source name); an odd-length list gives no renames. A case is valid
    when it has keys and its focus is one of them. With ``day`` None the
    placeholder stays in place, for :func:`for_day` to fill in later.
    """
    d = F.lit(token if day is None else as_date(day).isoformat())
    latest = raw.groupBy("case_name").agg(F.max_by(F.struct(*[F.col(c) for c in raw.columns]), "position").alias("r"))
    r = F.col("r")
    flt = F.trim(F.replace(r["cass_condition"], F.lit(token), d))
    renames = _items(r["cass_rename"], lower=False)
    olds = F.filter(renames, lambda x, i: i % 2 == 0)
    news = F.filter(renames, lambda x, i: i % 2 == 1)
    empty_map = F.create_map().cast("map<string,string>")
    keys = _items(r["primary_key"], lower=True)
    focus = F.lower(F.regexp_replace(r["care_field"], " ", ""))
    parsed = latest.select(
        F.col("case_name"), r["position"].alias("position"),
        F.replace(r["hive_sql"], F.lit(token), d).alias("source_sql"),
        _items(r["hive_drop"], lower=False).alias("drop_columns"),
        F.regexp_replace(r["cass_table"], " ", "").alias("target_table"),
        F.when(flt == "", F.lit(None).cast("string")).otherwise(flt).alias("target_filter"),
        F.when(F.size(renames) % 2 == 0, F.map_from_arrays(olds, news)).otherwise(empty_map).alias("renames"),
        keys.alias("keys"), _items(r["fields"], lower=True).alias("fields"),
        _items(r["ignor"], lower=True).alias("ignore"), focus.alias("focus"))
    no_keys = F.size("keys") == 0
    bad_focus = ~F.array_contains("keys", F.col("focus"))
    valid = ~no_keys & ~bad_focus
    error = F.when(no_keys, F.lit("no key columns")).when(
        bad_focus, F.concat(F.lit("focus '"), F.col("focus"), F.lit("' is not a key column")))
    return parsed.select(*parsed.columns, valid.alias("valid"), F.when(~valid, error).alias("error"))


def case_keyspaces(raw: DataFrame) -> dict[str, str]:
    """The keyspace that holds each case's target: by case name, spaces removed, the highest position winning."""
    latest = raw.groupBy("case_name").agg(F.max_by("keyspace", "position").alias("keyspace"))
    return {r.case_name: r.keyspace.replace(" ", "") for r in latest.collect()}


@dataclass
class Case:
    """A parsed case, ready to build its two sides."""

    case_name: str
    position: int
    source_sql: str
    drop_columns: list[str]
    target_table: str
    target_filter: str | None
    renames: dict[str, str]
    keys: list[str]
    fields: list[str]
    ignore: list[str]
    focus: str
    valid: bool
    error: str | None
    extra: dict = field(default_factory=dict)

    @property
    def star(self) -> bool:
        return self.fields == ["*"]


def collect_cases(parsed: DataFrame) -> list[Case]:
    """Bring the parsed cases (configuration, a few rows) to the driver in document order."""
    return [Case(**{k: (dict(v) if k == "renames" and v is not None else v) for k, v in r.asDict().items()})
            for r in parsed.orderBy("position").collect()]


def for_day(case: Case, day: str | _dt.date, token: str = DAY_TOKEN) -> Case:
    """A case parsed without a day, with ``day`` substituted into its query and filter."""
    return replace(case, source_sql=substitute_day(case.source_sql, day, token),
                   target_filter=substitute_day(case.target_filter, day, token))


TargetReader = Callable[[SparkSession, str], DataFrame]


def catalog_target(spark: SparkSession, table: str) -> DataFrame:
    """Read a target table registered in the session catalog."""
    return spark.table(table)


def case_sides(spark: SparkSession, case: Case, read_target: TargetReader = catalog_target
               ) -> tuple[DataFrame, DataFrame]:
    """Source (query result less dropped columns) and target (filtered, then renamed at once)."""
    source = drop_columns(read_query(spark, case.source_sql), case.drop_columns)
    target = rename_columns(filter_rows(read_target(spark, case.target_table), case.target_filter), case.renames)
    return source, target


def case_comparison(spark: SparkSession, case: Case, read_target: TargetReader = catalog_target,
                    sides: tuple[DataFrame, DataFrame] | None = None, lead_keys: Sequence[str] = ()) -> Comparison:
    """The validated comparison of a case; raises :class:`ReconcileError` when it cannot run."""
    if not case.valid:
        raise ReconcileError(case.error or "invalid case")
    source, target = sides or case_sides(spark, case, read_target)
    fields = "*" if case.star else case.fields
    return Comparison(source, target, [*lead_keys, *case.keys], fields, case.ignore)


ROLE_SCHEMA = T.StructType([T.StructField("case_name", T.StringType()),
                            T.StructField("column_name", T.StringType()), T.StructField("role", T.StringType())])


def column_roles(spark: SparkSession, cases: list[Case], read_target: TargetReader = catalog_target) -> DataFrame:
    """Every column of either side of each valid case with its role in the comparison."""
    rows = []
    for case in cases:
        if not case.valid:
            continue
        source, target = case_sides(spark, case, read_target)
        s, t = field_map(source), field_map(target)
        keys, ignore = set(case.keys), set(case.ignore)
        for name in dict.fromkeys([*s, *t]):
            a, b = s.get(name), t.get(name)
            if name in keys:
                role = "key"
            elif name in ignore:
                role = "ignored"
            elif any(x is not None and isinstance(x.dataType, TIMESTAMPS) for x in (a, b)):
                role = "timestamp"
            elif a is None or b is None:
                role = "one_side"
            elif not case.star and name not in case.fields:
                role = "not_listed"
            else:
                role = "compared"
            rows.append((case.case_name, name, role))
    return spark.createDataFrame(rows, ROLE_SCHEMA)
