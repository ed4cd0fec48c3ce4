"""Batched shuffle for large numbers of small numeric records.

With one row per text window, the row overhead would be several times the size of the record.
Instead, a task emits one row per destination, with each field serialized as a binary block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tieout.llm.arrays import changes, lengths_to_offsets, find_runs
from tieout.llm.texts import Texts

Records = dict[str, np.ndarray]
"""Columnar records: equal-length arrays keyed by field name."""


def take(records: Records, selector: np.ndarray) -> Records:
    """Select records by an index array or a boolean mask."""
    selector = np.flatnonzero(selector) if selector.dtype == bool else selector
    return {name: values[selector] for name, values in records.items()}


def concat_records(*batches: Records) -> Records:
    """Concatenate batches of records, which must have the same fields."""
    return {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }


@dataclass(frozen=True)
class Exchange:
    """A shuffle that groups records by ``bucket``.

    With more buckets than ``fan_out``, a task's rows would hold too few records to be worth
    packing. The shuffle then runs in multiple stages, each narrowing a record's bucket range by a
    factor of ``fan_out``. In every stage, a group is about the size of one bucket.

    Routing is independent of input row order, so tasks are safe to retry.

    Attributes:
        fields: The NumPy dtype of each field. Must include ``bucket``.
        n_buckets: Number of buckets, indexed from 0. A record that can go to any bucket has a
            negative hash instead of a bucket index.
        combine: Combiner that reduces any subset of records without changing their meaning. It runs
            before every stage and after the last, so frequent values do not skew a bucket.
    """

    fields: Mapping[str, type]
    n_buckets: int
    combine: Callable[[Records], Records]
    fan_out: int

    @property
    def schema(self) -> str:
        """The DDL schema of the rows returned by :meth:`send`."""
        fields_ddl = ", ".join(f"{name} binary" for name in self.fields)
        return f"destination long, sender long, {fields_ddl}"

    def send(self, records: Records) -> pa.RecordBatch:
        """Pack ``records`` into rows for the first shuffle stage."""
        return self._pack(records, range(self.n_buckets), self._widths()[0])

    def receive(
        self,
        packed_df: DataFrame,
        finalize: Callable[[Records], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Run the shuffle and ``finalize`` each bucket's combined records into ``schema`` rows."""
        for width, next_width in pairwise(self._widths()):
            packed_df = self._forward(packed_df, width, next_width)

        def reduce_bucket(table: pa.Table) -> pa.Table:
            return pa.table(finalize(self.combine(self._unpack(table))))

        return packed_df.groupBy("destination").applyInArrow(reduce_bucket, schema)

    def _widths(self) -> list[int]:
        """Return the number of buckets per destination for each shuffle stage."""
        widths = [1]
        while widths[0] * self.fan_out < self.n_buckets:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def _forward(self, packed_df: DataFrame, width: int, next_width: int) -> DataFrame:
        def repack_group(table: pa.Table) -> pa.Table:
            buckets = range(self.n_buckets)[table["destination"][0].as_py() * width :][
                :width
            ]
            return pa.table(self._pack(self._unpack(table), buckets, next_width))

        salted_df = packed_df.withColumn("salt", pmod(xxhash64("sender"), lit(width)))
        return salted_df.groupBy("destination", "salt").applyInArrow(
            repack_group, self.schema
        )

    def _pack(self, records: Records, buckets: range, width: int) -> pa.RecordBatch:
        """Combine ``records`` and pack them into one row per non-empty range of ``width`` buckets."""
        records = self.combine(records)
        n_partitions = math.ceil(len(buckets) / width)
        bucket_ids = records["bucket"].astype(np.int64)
        partition_ids = np.where(
            bucket_ids < 0,
            bucket_ids % n_partitions,
            (bucket_ids - buckets.start) // width,
        )
        # Downcast because NumPy sorts narrow integer types in linear time.
        order = np.argsort(
            partition_ids.astype(np.min_scalar_type(n_partitions)), kind="stable"
        )
        run_starts, counts = find_runs(changes(partition_ids[order]))
        columns = {
            "destination": buckets.start // width + partition_ids[order[run_starts]],
            "sender": np.full(len(run_starts), bucket_ids.sum()),
        }
        for name, dtype in self.fields.items():
            values = records[name].astype(dtype, copy=False)[order]
            blocks = Texts(
                values.view(np.uint8), lengths_to_offsets(counts) * values.itemsize
            )
            columns[name] = blocks.to_arrow()
        return pa.record_batch(columns)

    def _unpack(self, table: pa.Table) -> Records:
        return {
            name: Texts.of(table[name]).data.view(dtype)
            for name, dtype in self.fields.items()
        }
