"""Reconcile a migrated table with its source using Spark."""

from tieout.errors import RepairError, SchemaError
from tieout.functions.canonical import canonical_json
from tieout.functions.elements import (
    any_element,
    filter_elements,
    is_empty,
    qualifier,
    remap_elements,
    select_element_fields,
)
from tieout.functions.equality import (
    array_equal,
    scalar_equal,
    struct_array_equal,
    struct_equal,
    values_equal,
)
from tieout.modes import Mode
from tieout.operators.audit import Audit, audit, first_violation, summary
from tieout.operators.content import compare_rows, content_mismatches
from tieout.operators.keys import duplicate_keys, key_mismatches, key_status
from tieout.operators.pairing import (
    copartition,
    pair_rows,
    sample_pairs,
    shared_columns,
    unique_pairs,
)
from tieout.operators.reports import reconcile_tables, write_report
from tieout.operators.rules import (
    backfill,
    check_derived,
    check_empty,
    check_kept,
    classify_cases,
    rule_inputs,
    rule_violations,
)
from tieout.operators.runs import record_run
from tieout.operators.verdict import Result, reconcile
from tieout.plans.comparison import plan_comparison
from tieout.plans.config import TablePair
from tieout.plans.rule import BackfillRule
from tieout.sources.readers import Location, load_pair
from tieout.sources.stored import StoredTable

__all__ = [
    "Audit",
    "BackfillRule",
    "Location",
    "Mode",
    "RepairError",
    "Result",
    "SchemaError",
    "StoredTable",
    "TablePair",
    "any_element",
    "array_equal",
    "audit",
    "backfill",
    "canonical_json",
    "check_derived",
    "check_empty",
    "check_kept",
    "classify_cases",
    "compare_rows",
    "content_mismatches",
    "copartition",
    "duplicate_keys",
    "filter_elements",
    "first_violation",
    "is_empty",
    "key_mismatches",
    "key_status",
    "load_pair",
    "pair_rows",
    "plan_comparison",
    "qualifier",
    "reconcile",
    "reconcile_tables",
    "record_run",
    "remap_elements",
    "rule_inputs",
    "rule_violations",
    "sample_pairs",
    "scalar_equal",
    "select_element_fields",
    "shared_columns",
    "struct_array_equal",
    "struct_equal",
    "summary",
    "unique_pairs",
    "values_equal",
    "write_report",
]
