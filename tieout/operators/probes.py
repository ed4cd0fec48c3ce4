"""Validate expressions on a small sample before using them in a long-running job."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tieout.functions.names import Key, key_names, quote_all
from tieout.operators.pairing import get_lowest_pair_keys, unique_pairs
from tieout.operators.skew import prefilter_by_keys
from tieout.operators.verdict import SPARK_ERRORS, describe_error

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Probe:
    """An expression over ``src`` and ``tgt``, with its input columns and result type."""

    name: str
    dtype: str
    expression: Column
    source_columns: Sequence[str] = ()
    target_columns: Sequence[str] = ()


@dataclass(frozen=True)
class ProbeReport:
    """The results of a probe run.

    Attributes:
        rows: The key columns and one result column per probe.
        errors: The error message for each probe name, or None if the probe succeeded.
    """

    rows: DataFrame
    errors: dict[str, str | None]


def run_probes(
    source: DataFrame,
    target: DataFrame,
    key: Key,
    probes: Sequence[Probe],
    n: int = 100,
) -> ProbeReport:
    """Evaluate the probes on the first ``n`` unique pairs in key order.

    A probe that fails during planning, column reads or execution produces a null column and does
    not affect the other probes.
    """
    sample_keys = _materialize_sample(get_lowest_pair_keys(source, target, key, n))
    key = key_names(key)

    def select_sample(
        df: DataFrame, column_lists: Iterable[Sequence[str]]
    ) -> DataFrame:
        required_columns = dict.fromkeys(chain(key, *column_lists))
        return prefilter_by_keys(
            df.select(*quote_all(required_columns)), sample_keys, key, n
        )

    def evaluate(selected_probes: Sequence[Probe]) -> DataFrame:
        pairs = unique_pairs(
            select_sample(source, (probe.source_columns for probe in selected_probes)),
            select_sample(target, (probe.target_columns for probe in selected_probes)),
            key,
        )
        exprs = {probe.name: probe.expression for probe in selected_probes}
        columns = [
            exprs.get(p.name, lit(None)).cast(p.dtype).alias(p.name) for p in probes
        ]
        sorted_pairs = pairs.orderBy(*quote_all(key)).limit(n)
        return _materialize_sample(sorted_pairs.select(*quote_all(key), *columns))

    def get_probe_error(probe: Probe) -> str | None:
        try:
            evaluate([probe])
        except SPARK_ERRORS as error:
            return describe_error(error)
        return None

    try:
        report = ProbeReport(evaluate(probes), {probe.name: None for probe in probes})
    except SPARK_ERRORS:
        errors = {probe.name: get_probe_error(probe) for probe in probes}
        report = ProbeReport(
            evaluate([p for p in probes if errors[p.name] is None]), errors
        )
    for name, error in report.errors.items():
        if error is None:
            logger.info("probe %s can be evaluated", name)
        else:
            logger.warning("probe %s cannot be evaluated: %s", name, error)
    return report


def _materialize_sample(df: DataFrame) -> DataFrame:
    """Collect a small sample and embed it in the query plan, so it needs no storage."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)
