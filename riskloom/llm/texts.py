"""Helpers for applying vectorised Python UDFs to texts in batches of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from riskloom.llm.arrays import slice_by_size
from riskloom.llm.memory import release_memory

BATCH_BYTES = 2 * 2**20


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in UTF-8 bytes."""
    return pc.binary_length(texts).to_numpy()


def make_text_udf_column(
    batch_fn: Callable[[pa.Array], Sequence],
    fields: dict[str, pa.DataType],
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `batch_fn` to arrays of texts in an Arrow UDF, returning one struct of `fields` per input row.

    Batches are split at row boundaries into slices of about `max_bytes`, so worker memory scales with the
    longest text rather than the batch size. Texts are never split, and nulls are passed as empty strings.
    """
    result_type = pa.struct(fields)

    @F.arrow_udf(from_arrow_type(result_type))
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_by_size(byte_lengths(texts), max_bytes):
                columns = zip(
                    batch_fn(texts[batch_slice]), fields.values(), strict=True
                )
                yield pa.StructArray.from_arrays(
                    [pa.array(values, dtype) for values, dtype in columns],
                    type=result_type,
                )
            release_memory()

    return process_batches(text_or_empty())


def select_document_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Select `doc_id` and the fields of a struct column for each row of `docs`."""
    return docs.select(doc_id(), struct_col.alias("result")).select(
        "doc_id", "result.*"
    )
