"""copyaudit: reconcile two copies of a table with Spark.

Given a source and a target that Spark can read, copyaudit lines up their
columns, normalises NULLs, numbers and timestamps, and reports row-count
gaps, missing, extra and duplicate keys and field-level differences -- for
one table pair or a whole suite of configured cases -- as DataFrames.
"""

from copyaudit.functions.normalize import DEFAULT_POLICY, STRICT_POLICY, Policy
from copyaudit.operators.comparison import Comparison, ReconcileError

__all__ = ["Comparison", "DEFAULT_POLICY", "Policy", "ReconcileError", "STRICT_POLICY"]
