"""Arrow-batched functions over a text column, for work that Spark's own functions cannot express."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


# Text that Spark hands to a Python worker at a time.
BATCH_BYTES = 4 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Let this session send Python workers at most ``BATCH_BYTES`` at a time, or one text if that is longer.

    By default a batch ends after 10,000 rows or 64 MB.  Workers and the JVM both hold whole
    batches, and idle workers keep the memory while later jobs run.  The setting stays, for
    Spark reads it when a job starts.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def sha256_hex(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def text_struct(text: Column, schema: str,
                start: Callable[[], Callable[[bytes], tuple]]) -> Column:
    """A struct column computed from each whole text, as UTF-8 bytes; a null text counts as empty.

    ``start`` runs once in each task and returns the function of one text, which
    gives the values of the struct's fields in order.
    """
    fields = StructType.fromDDL(schema)
    arrow = pa.struct([(f.name, to_arrow_type(f.dataType)) for f in fields])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of_text = start()
        for batch in batches:
            rows: Iterable[tuple] = [of_text(value.as_py()) for value in batch]
            columns = list(zip(*rows)) or [()] * len(arrow)
            yield pa.StructArray.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, arrow)], fields=list(arrow))

    return F.arrow_udf(run, fields)(F.coalesce(text, F.lit("")).cast("binary"))
