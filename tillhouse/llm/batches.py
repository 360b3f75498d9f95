"""Helpers for applying vectorized functions to texts in batches of a few megabytes."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.operators.columns import ensure_min_parallelism

# Maps an array of texts to output columns of the same length, keyed by column name.
TextFunction = Callable[[pa.Array], Mapping[str, Any]]

SLICE_BYTES = 4 * 2**20


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous slices of whole texts, each at most ``target_bytes`` in size excluding its last text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // target_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(texts)])]


def with_text_columns(
    docs: DataFrame,
    schema_ddl: str,
    fn_factory: Callable[[], TextFunction],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` to ``docs`` by applying a vectorized function to ``text``.

    Each task calls ``fn_factory`` once to create the function. Only the text column is sent to Python, with invalid
    UTF-8 replaced. There is no shuffle unless the input has fewer partitions than there are cores.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    @F.arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_fn = fn_factory()
        for texts in batches:
            for row_slice in slice_by_bytes(texts, slice_bytes):
                values = text_fn(texts[row_slice])
                yield pa.StructArray.from_arrays(
                    [pa.array(values[f.name], f.type) for f in fields], fields=fields
                )
            # Workers are reused across tasks, so Arrow would otherwise hold peak batch memory until the worker exits.
            pa.default_memory_pool().release_unused()

    # Prevent Spark from evaluating the UDF twice when a downstream filter references the new columns.
    text_udf = compute_columns.asNondeterministic()
    struct_col = "computed"
    while struct_col in map(str.lower, docs.columns):
        struct_col = f"_{struct_col}"
    result_df = ensure_min_parallelism(docs, ["doc_id"]).withColumn(
        struct_col, text_udf(F.make_valid_utf8("text"))
    )
    return result_df.withColumns(
        {name: F.col(struct_col)[name] for name in schema.names}
    ).drop(struct_col)
