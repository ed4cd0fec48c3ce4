"""Fault injection tests on order tables, with expected counts derived from key arithmetic."""

import duckdb
import pytest

from tieout import duplicate_keys, load_pair, reconcile, summary
from tieout.jobs.tables import ASSETS_RULE

TABLES = {
    "flat_source": """
        SELECT * REPLACE (if(o_orderkey % 19 = 0, NULL, o_orderpriority) AS o_orderpriority)
        FROM orders""",
    "flat_target": """
        SELECT * REPLACE (
          if(o_orderkey % 17 = 0, NULL, o_orderstatus) AS o_orderstatus,
          o_totalprice + (o_orderkey % 13 = 0)::INT AS o_totalprice)
        FROM flat_source WHERE o_orderkey % 97 <> 0
        UNION ALL
        SELECT * REPLACE (o_orderkey + 10000000 AS o_orderkey)
        FROM flat_source WHERE o_orderkey % 101 = 0""",
    "nested_source": """
        SELECT c_custkey, {'name': c_name, 'segment': c_mktsegment} AS profile,
          list(o_orderpriority) AS tags,
          list({'okey': o_orderkey, 'status': o_orderstatus}) AS items
        FROM customer JOIN orders ON o_custkey = c_custkey GROUP BY ALL""",
    "nested_target": """
        SELECT c_custkey,
          {'segment': if(c_custkey % 11 = 0, 'X', profile.segment), 'name': profile.name}
            AS profile,
          CASE WHEN c_custkey % 29 = 0 THEN NULL WHEN c_custkey % 7 = 0 THEN tags || tags
            ELSE list_reverse(tags) END AS tags,
          [{'status': if(e.okey % 53 = 0, 'X', e.status), 'okey': e.okey}
            FOR e IN list_reverse(items)] AS items
        FROM nested_source""",
    "rule_source": """
        SELECT o_custkey AS ACCT_ID,
          if(o_custkey % 23 = 0, NULL, list({
            'INCM_SOURCE': CASE WHEN o_orderstatus = 'F' THEN 'CUSTOMER_PROVIDED'
              WHEN o_orderkey % 5 <> 0 THEN 'MODELED' END,
            'INCOME_CHANNEL_NAME': o_orderpriority,
            'STRATEGY_NAME': 'S' || (o_orderkey % 4),
            'INCOME_LAST_MODIFIED_SOURCE_SYSTEM': 'SYS' || (o_orderkey % 2),
            'INCOME_REPORTED_TS': o_orderdate,
            'ASSETS_AMOUNT': if(o_orderkey % 3 = 0, floor(o_totalprice)::BIGINT, NULL),
            'UNTAXED_INCOME_AMOUNT': if(o_orderkey % 7 = 0, o_orderkey, NULL)})) AS INCOME,
          [asset('SEED', 'WEB', 'S0', 'SYS0', TIMESTAMP '2020-01-01', o_custkey, NULL::BIGINT)]
            AS seed,
          CASE o_custkey % 4 WHEN 0 THEN seed WHEN 1 THEN [] END AS assets
        FROM orders GROUP BY o_custkey""",
    "rule_clean": """
        SELECT ACCT_ID, if(len(assets) > 0, assets, coalesce([
          asset(e.INCM_SOURCE, e.INCOME_CHANNEL_NAME, e.STRATEGY_NAME,
            e.INCOME_LAST_MODIFIED_SOURCE_SYSTEM, e.INCOME_REPORTED_TS, e.ASSETS_AMOUNT,
            e.UNTAXED_INCOME_AMOUNT)
          FOR e IN INCOME IF e.INCM_SOURCE = 'CUSTOMER_PROVIDED'
            AND coalesce(e.ASSETS_AMOUNT, e.UNTAXED_INCOME_AMOUNT) IS NOT NULL], [])) AS assets
        FROM rule_source""",
    "rule_target": """
        SELECT ACCT_ID,
          CASE WHEN ACCT_ID % 31 = 0 THEN NULL WHEN ACCT_ID % 9 = 0 THEN rule_clean.assets || seed
            ELSE list_reverse(rule_clean.assets) END AS assets
        FROM rule_clean JOIN rule_source USING (ACCT_ID)""",
}
COMPARISONS = {
    "flat_target": ("flat_source", "o_orderkey", []),
    "nested_target": ("nested_source", "c_custkey", []),
    "rule_target": ("rule_source", "ACCT_ID", [ASSETS_RULE]),
    "rule_clean": ("rule_source", "ACCT_ID", [ASSETS_RULE]),
}


@pytest.fixture(scope="module")
def comparison(spark, sample_dir, tmp_path_factory):
    """Return a function that loads (source, target, key, rules) for a target table name."""
    data_dir = tmp_path_factory.mktemp("faults")
    fields = ", ".join(ASSETS_RULE.mapping.values())
    struct_entries = ", ".join(
        f"'{name}': {name}" for name in ASSETS_RULE.mapping.values()
    )
    with duckdb.connect() as connection:
        connection.execute(f"CREATE MACRO asset({fields}) AS {{{struct_entries}}}")
        for name in ("orders", "customer"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        for name, statement in TABLES.items():
            connection.execute(f"CREATE TABLE {name} AS {statement}")
            connection.table(name).write_parquet(str(data_dir / name))

    def load_comparison_args(target: str) -> tuple:
        source, key, rules = COMPARISONS[target]
        return *load_pair(spark, data_dir / source, data_dir / target), key, rules

    return load_comparison_args


@pytest.mark.parametrize(
    ("target", "mode", "expected"),
    [
        (
            "flat_target",
            "strict",
            dict(
                missing=155,
                extra=149,
                o_totalprice=1142,
                o_orderstatus=873,
                any_column=1948,
            ),
        ),
        (
            "flat_target",
            "lenient",
            dict(missing=155, extra=149, o_totalprice=1142, any_column=1142),
        ),
        (
            "nested_target",
            "strict",
            dict(profile=137, tags=259, items=255, any_column=564),
        ),
        (
            "nested_target",
            "lenient",
            dict(profile=137, tags=207, items=255, any_column=526),
        ),
        ("rule_target", "strict", dict(keep=53, derive=107, empty=36)),
        ("rule_target", "lenient", dict(keep=53, derive=107, empty=18)),
    ],
)
def test_summary_counts_all_injected_faults(comparison, target, mode, expected):
    counts = summary(*comparison(target), mode=mode).collect()
    assert {row.check_name: row.n_failed for row in counts if row.n_failed} == expected


@pytest.mark.parametrize(
    ("target", "expected"),
    [
        ("flat_target", ["failed", "skipped", "skipped"]),
        ("nested_target", ["passed", "failed", "skipped"]),
        ("rule_target", ["passed", "passed", "failed"]),
        ("rule_clean", ["passed", "passed", "passed"]),
    ],
)
def test_reconcile_stops_at_first_failed_stage(comparison, target, expected):
    result = reconcile(*comparison(target))
    assert [stage.status for stage in result.stages.values()] == expected


def test_duplicate_composite_keys_are_counted(spark, sample_dir):
    line_items = spark.read.parquet(f"{sample_dir}/lineitem.parquet")
    duplicates = duplicate_keys(line_items, ["l_orderkey", "l_linenumber"])
    assert duplicates.selectExpr("count(*)", "sum(n_rows)").first() == (11785, 25953)
