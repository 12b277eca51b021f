"""Best-fit packing of pieces into training sequences, using patterns fitted to their lengths.

Only the length histogram is collected to the driver. The resulting plan assigns a slot to the n-th
piece of each length, so pieces only need to be ranked within their length and joined to the plan.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from deedmill.llm.packing_plan import PATTERN_PIECES, Plan, plan_sequences
from deedmill.operators.ordering import row_number, with_window_measures
from deedmill.workspace import materialize

SEQUENCE_TOKENS = 2048

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "ranks",
    "copies",
    "first_sequence",
    "first_offset",
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    order_by: Sequence[str] = ("doc_id", "piece"),
    max_pattern_pieces: int = PATTERN_PIECES,
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` within it, both zero-based and without gaps.

    Each `length` must be between 1 and `capacity`. Every row gets its own slot, including
    duplicates, and pieces of equal length are assigned in `order_by` order. Existing
    `sequence_id` and `offset` columns are overwritten.
    """
    rows = materialize(
        pieces.select(
            col("length").cast("bigint").alias("length"),
            monotonically_increasing_id().alias("tie"),
            struct("*").alias("row"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    histogram = np.array([counts.get(length, 0) for length in range(capacity + 1)])
    plan = plan_sequences(histogram, max_pattern_pieces)

    sort_keys = [*(col("row")[name] for name in order_by), "tie"]
    ranked = with_window_measures(rows, ["length"], sort_keys, rank=row_number())
    # Safe to broadcast: each layout exhausts a pattern or a length, so capacity bounds plan size.
    slots = broadcast(pieces.sparkSession.createDataFrame(_slots(plan)))
    assigned = (
        ranked.join(slots, "length")
        .withColumn("nth", col("rank") - col("first_rank"))
        .filter("nth >= 0 AND nth < ranks")
    )
    row = (
        col("row")
        .withField("sequence_id", expr("first_sequence + nth DIV copies"))
        .withField("offset", expr("first_offset + nth % copies * length"))
    )
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of each sequence's pieces, and list their document IDs and offsets."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _slots(plan: Plan) -> pa.Table:
    """Build a lookup table mapping each length and rank range to its sequences and offset."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for layout, count in plan:
        offset = 0
        for length, copies in layout:
            slots.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    copies * count,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += copies * count
            offset += copies * length
        sequence_id += count
    columns = np.array(slots, dtype=np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), names=_SLOT_COLUMNS)
