"""Running the comparison cases against targets found by keyspace and table name."""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copyaudit.operators.comparison import Comparison
from copyaudit.plans.cases import case_comparison, case_keyspaces
from copyaudit.plans.suite import CASES_AT_ONCE, CASES_TABLE, SUITE_SCHEMA, load_cases, prepare_catalog
from copyaudit.sources.sinks import kept
from copyaudit.sources.tables import read_parquet_table

log = logging.getLogger(__name__)

KeyspaceReader = Callable[[SparkSession, str, str], DataFrame]


def reconcile_keyspaces(spark: SparkSession, folder: str, day: str | _dt.date, read: KeyspaceReader,
                        standby: str) -> DataFrame:
    """One verdict row per keyspace and case: each case against its own keyspace and against ``standby``.

    ``read`` loads a table by keyspace and name, for example through the
    serving store's connector. All cases are validated before any runs. A
    keyspace or table that cannot be read makes the case invalid there only, and
    one that fails while it runs has a row without counts.
    """
    prepare_catalog(spark, folder)
    keyspaces = case_keyspaces(read_parquet_table(spark, folder, CASES_TABLE))
    plans: list[tuple[str, str, Comparison | None]] = []
    for case in load_cases(spark, folder, day):
        for keyspace in dict.fromkeys([keyspaces[case.case_name], standby]):
            try:
                plan = case_comparison(spark, case, lambda session, table, k=keyspace: read(session, k, table))
            except Exception:  # unreadable here, which the row says
                plan = None
            plans.append((keyspace, case.case_name, plan))
    columns = [c for c in SUITE_SCHEMA.fields if c.name not in ("case_name", "valid", "error")]
    nothing = [F.lit(False if c.name in ("count_ok", "passed") else None).cast(c.dataType).alias(c.name) for c in columns]

    def run(plan: tuple[str, str, Comparison | None]) -> DataFrame:
        keyspace, name, comparison = plan
        labels = [F.lit(keyspace).alias("keyspace"), F.lit(name).alias("case_name"), F.lit(comparison is not None).alias("valid")]
        if comparison is not None:
            try:
                return kept(comparison.summary().select(*labels, *[c.name for c in columns]), "keyspace-verdicts")
            except Exception as exc:  # a case that fails while it runs stops no other
                log.warning("case %s failed against %s: %s", name, keyspace, exc)
        return spark.range(1).select(*labels, *nothing)

    with ThreadPoolExecutor(CASES_AT_ONCE) as pool:
        return reduce(DataFrame.unionByName, pool.map(run, plans))
