"""Binary packing for shuffling large volumes of small numeric records.

A Spark row costs several times as much as a record of a few numbers. Each task therefore packs all its records for a
bucket into one row, with a binary column per field, and the task that receives the bucket unpacks them into arrays.
"""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from isobarn.llm.arrays import binary_array, flatten_bytes, run_starts


class RecordCodec:
    """Packs and unpacks records whose schema is given as NumPy dtypes keyed by field name."""

    def __init__(self, **fields: type):
        self._fields = fields
        self.schema = ", ".join(
            ["bucket BIGINT", *(f"{name} BINARY" for name in fields)]
        )

    def pack(self, buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
        """Pack the records into one row per non-empty bucket. Omitted fields are filled with zeros."""
        # A stable sort keeps similar records together, which compresses well; on narrow integers it is a radix sort.
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
        )
        buckets = buckets[order].astype(np.int64)
        starts = run_starts(buckets)
        bounds = np.append(starts, len(order))
        packed = {"bucket": buckets[starts]}
        for name, dtype in self._fields.items():
            values = (
                columns[name][order].astype(dtype, copy=False)
                if name in columns
                else np.zeros(len(order), dtype)
            )
            packed[name] = binary_array(values, bounds).cast(pa.binary())
        return pa.record_batch(packed)

    def unpack(self, table: pa.Table) -> SimpleNamespace:
        """Unpack the records from all rows into one array per field."""
        return SimpleNamespace(
            **{
                name: flatten_bytes(table[name])[0].view(dtype)
                for name, dtype in self._fields.items()
            }
        )
