"""Split a table of items into blocks that are small enough to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    floor,
    octet_length,
    xxhash64,
)

from rimeforge.operators.ordering import running_sum, with_windows
from rimeforge.sources.scratch import materialize_measured

# Estimated per-row overhead, in addition to the string columns.
_ROW_BYTES = 8


def split_into_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Return materialized blocks with at most ``block_bytes`` of text, excluding their last item.

    Rows must be distinct and have an ``item_id``. Empty input produces no blocks.
    """
    string_cols = [name for name, dtype in items.dtypes if dtype == "string"]
    row_size = octet_length(concat_ws("", *string_cols)) + _ROW_BYTES
    items, total_bytes = materialize_measured(items, "items", F.sum(row_size))
    if (total_bytes or 0) <= block_bytes:
        return [items] if total_bytes else []
    ordered = items.withColumn("checksum", xxhash64(*string_cols))
    ordered = with_windows(
        ordered, [], ["item_id", "checksum"], end=running_sum(row_size)
    )
    blocks = ordered.withColumn("block", floor((col("end") - row_size) / block_bytes))
    blocks, block_ids = materialize_measured(blocks, "blocks", collect_set("block"))
    return [
        blocks.filter(col("block") == n).select(*items.columns)
        for n in sorted(block_ids)
    ]
