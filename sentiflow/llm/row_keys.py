"""Keys of single rows, so that what is decided about one text does not reach others under the same id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_KEY = "__row_key"


def with_row_key(docs: DataFrame, id_column: str, *judged: str) -> DataFrame:
    """``docs`` with a key that only rows with the same id and the same ``judged`` columns share.

    Keys compare by id first and hold no nulls at their top, so that rows without an id
    take part in joins as well; they come after all others.
    """
    return docs.withColumn(ROW_KEY, F.struct(
        F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), F.xxhash64(*judged).alias("content")))
