"""Map-side partial aggregation, so that a frequent value is shuffled once per task rather than once per occurrence."""

from collections.abc import Iterable, Iterator

import pyarrow as pa


def compute_partial_counts(
    arrays: Iterable[pa.Array], value_col: str, most_values: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts ``n`` per ``value_col``, flushing once ``most_values`` distinct values are buffered."""
    buffer = []
    for array in arrays:
        combined = pa.concat_tables(
            [*buffer, pa.table(array.value_counts().flatten(), [value_col, "n"])]
        )
        totals = combined.group_by(value_col, use_threads=False).aggregate(
            [("n", "sum")]
        )
        buffer = [totals.select([value_col, "n_sum"]).rename_columns([value_col, "n"])]
        if len(totals) >= most_values:
            yield from buffer.pop().to_batches()
    for totals in buffer:
        yield from totals.to_batches()
