"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

The vectors are made whole numbers and cut into parts.  Blocks of vectors are turned once
into trees of balls, one for each part position, and kept in the shared folder.  Every round
of learning then reads only the balls: most of them belong to one entry whole, and their
cached sums are all that is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from sentiflow.llm.metric_tree import Balls, build_balls, nearest_entries
from sentiflow.session import materialize

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Components are kept below this size, so that no sum of squares leaves 64 bits.
_LARGEST = 1 << 26
# Components in one block of vectors.
_BLOCK = 1 << 20
_TREE = ("array<struct<place:array<int>,points:array<int>,counts:array<bigint>,start:array<int>,end:array<int>,"
         "child:array<int>,radius:array<double>>>")


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.floor(vectors.astype(np.float64) * SCALE).astype(np.int64)


def _block_schema(vectors: DataFrame) -> StructType:
    return StructType([*(StructField(name, ArrayType(vectors.schema[name].dataType)) for name in ("id", "label")),
                       *StructType.fromDDL(f"parts {_TREE}")])


def _grow(parts: int, schema: pa.Schema):
    """Turns batches of vectors into blocks: their ids and labels, and a tree for every part."""
    def tree(values: np.ndarray) -> dict:
        points, which, counts = np.unique(values, axis=0, return_inverse=True, return_counts=True)
        balls, order = build_balls(points, counts)
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        return {"place": place[which.reshape(-1)], "points": balls.points.reshape(-1), "counts": balls.counts,
                "start": balls.start, "end": balls.end, "child": balls.child.reshape(-1), "radius": balls.radius}

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            width = len(batch["vector"][0])
            rows = max(1, _BLOCK // width)
            for at in range(0, len(batch), rows):
                block = batch.slice(at, rows)
                values = whole_numbers(block["vector"].flatten().to_numpy(zero_copy_only=False)).reshape(len(block), width)
                ends = pa.array([0, len(block)], pa.int32())
                trees = [tree(part) for part in np.split(values, parts, axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends, pa.concat_arrays([block[name]])).cast(schema.field(name).type)
                     for name in ("id", "label")] + [pa.array([trees], schema.field("parts").type)], schema=schema)
    return grow


def _trees(parts: pa.ListScalar) -> Iterator[tuple[Balls, np.ndarray]]:
    for part in parts:
        field = {name: part[name].values.to_numpy() for name in part}
        n = len(field["counts"])
        yield Balls(field["points"].astype(np.int64).reshape(n, -1), field["counts"], field["start"], field["end"],
                    field["child"].reshape(-1, 2), field["radius"]), field["place"]


def _sum_entries(codebooks: np.ndarray):
    """Sums over the points of each entry, once for a task: part, entry, position (the last: their number)."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = codebooks.shape
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for block in batch["parts"]:
                for part, (balls, _) in enumerate(_trees(block)):
                    total[part] += nearest_entries(balls, codebooks[part])[1]
        used = np.argwhere(total[:, :, -1:] + np.zeros_like(total))
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int32()) for c in used.T), pa.array(total[tuple(used.T)])],
                                         names=["part", "entry", "position", "total"])
    return add


def _encode(codebooks: np.ndarray, schema: pa.Schema):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, block in zip(batch["id"], batch["label"], batch["parts"]):
                codes, error = [], 0
                for part, (balls, place) in enumerate(_trees(block)):
                    nearest, _ = nearest_entries(balls, codebooks[part])
                    squares = ((balls.points - codebooks[part][nearest]) ** 2).sum(axis=1)
                    codes.append(nearest[place])
                    error = error + squares[place]
                codes = pa.array(np.column_stack(codes).reshape(-1), pa.int32())
                ends = pa.array(np.arange(len(error) + 1) * len(codebooks), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [ids.values, labels.values, pa.ListArray.from_arrays(ends, codes).cast(schema.field("code").type),
                     pa.array(error, pa.int64())], schema=schema)
    return encode


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                     label_column: str = "label", parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, position).

    The table has the id and label columns, ``code`` (the entry of each part) and ``error``
    (squared distance from the coded vector, in units of 1 / ``SCALE``).  Components are rounded
    down to such units.  Each codebook begins with the ``entries`` vectors of the smallest
    ids (null ids last) and moves to the means of its parts, rounded down, ``rounds``
    times; equally near entries: the first.

    Left out are null vectors and those with null, infinite or NaN components, or with
    components beyond 2**26 units; also vectors whose length is not that of the vector with the
    smallest id.  That length must be a multiple of ``parts``.  Repeated rows count each
    time.  Without any vector the table is empty and the codebooks have no entries.
    """
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x * SCALE) < _LARGEST, F.lit(False)))
    given = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"),
                           F.col(vector_column).alias("vector")).where(usable & (F.size("vector") > 0))
    first = given.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    out = StructType([given.schema["id"], given.schema["label"], *StructType.fromDDL("code array<int>, error bigint")])
    if not first:
        empty = vectors.sparkSession.createDataFrame([], out)
        return empty.toDF(id_column, label_column, "code", "error"), np.empty((parts, 0, 0), np.int64)
    width = len(first[0]["vector"])
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    start = whole_numbers(np.array([r["vector"] for r in first if len(r["vector"]) == width]))
    codebooks = np.stack(np.split(start, parts, axis=1))
    schema = _block_schema(given)
    blocks = materialize(given.where(F.size("vector") == width).mapInArrow(_grow(parts, to_arrow_schema(schema)), schema))
    for _ in range(rounds):
        sums = (blocks.select("parts").mapInArrow(_sum_entries(codebooks), "part int, entry int, position int, total bigint")
                .groupBy("part", "entry", "position").agg(F.sum("total").alias("total")))
        total = np.zeros((parts, codebooks.shape[1], width // parts + 1), np.int64)
        for part, entry, position, value in sums.collect():  # as many numbers as the codebooks have
            total[part, entry, position] = value
        number = total[:, :, -1:]
        codebooks = np.where(number > 0, total[:, :, :-1] // np.maximum(number, 1), codebooks)
    coded = blocks.mapInArrow(_encode(codebooks, to_arrow_schema(out)), out)
    return coded.toDF(id_column, label_column, "code", "error"), codebooks
