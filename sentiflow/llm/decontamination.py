"""Documents that contain benchmark items, by size-partitioned MinHash containment search.

A test item is short and a document may be long, so the two are compared by
containment: the share of the item's word shingles that the document has.  Shingles
that no item has cannot add to it, so a document is reduced to those that some item
has.  Items fall into classes by size.  The size of a reduced document and that of a
class say how alike their sets must be where the document contains an item of the class,
and so how many MinHash values must be compared to miss such a match once in a billion
times.  Items that share one of these values with the document are candidates, verified
by exact containment.  Few documents hold so much of other items that this would take
more values than a signature has; there, items that share a shingle are the candidates.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sentiflow.llm.passages import mixed, window_hashes
from sentiflow.llm.row_keys import ROW_KEY, with_row_key
from sentiflow.session import broadcast_if_small

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MISSED = 1e-9
SIGNATURE_VALUES = 128
# Items are searched in blocks of about this many bytes, each in one pass over the documents.
# A task holds about ten times as much for their signatures.
BLOCK_BYTES = 8 << 20

_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def shingles(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes of a text, without ASCII case and punctuation.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    words = text.translate(_PLAIN).split()
    return np.unique(window_hashes(words, min(size, len(words)))) if words else np.empty(0, np.uint64)


def signatures(members: np.ndarray, starts: np.ndarray, values: int) -> np.ndarray:
    """MinHash values of the sets that begin at ``starts`` in ``members``, one row for each place in a signature."""
    rows = np.empty((values, len(starts)), np.uint64)
    for row, seed in zip(rows, mixed(np.arange(1, values + 1, dtype=np.uint64))):
        # The place in the signature is mixed in: only values at equal places may match.
        row[:] = mixed(np.minimum.reduceat(mixed(members ^ seed), starts) + seed)
    return rows


class _Lookup:
    """Items by hash value."""

    def __init__(self, values: np.ndarray, items: np.ndarray):
        order = np.argsort(values)
        self._values, self._items = values[order], items[order]

    def items_with(self, values: np.ndarray) -> set[int]:
        first, end = (np.searchsorted(self._values, values, side) for side in ("left", "right"))
        return {i for a, b in zip(first.tolist(), end.tolist()) if a < b for i in self._items[a:b].tolist()}


class ItemIndex:
    """Test items, indexed by size class for containment search."""

    def __init__(self, items: list[tuple[object, bytes]], size: int, containment: float,
                 signature_values: int = SIGNATURE_VALUES):
        self._size, self._containment, self._most_values = size, containment, signature_values
        self._items = [(key, s) for key, text in items if len(s := shingles(text, size))]
        self._short = sorted({n for _, text in items
                              if 0 < (n := len(text.translate(_PLAIN).split())) < size})
        self.known = np.unique(np.concatenate([s for _, s in self._items])) if self._items else np.empty(0, np.uint64)
        classes = defaultdict(list)
        for i, (_, s) in enumerate(self._items):
            classes[len(s).bit_length()].append(i)
        # For each class its least size, its items by MinHash value and its items by shingle.
        self._classes = [self._class_of(np.array(own)) for own in classes.values()]

    def _class_of(self, own: np.ndarray) -> tuple[int, _Lookup, _Lookup]:
        sizes = np.array([len(self._items[i][1]) for i in own])
        members = np.concatenate([self._items[i][1] for i in own])
        minhashes = signatures(members, np.cumsum(sizes) - sizes, self._most_values)
        return (int(sizes.min()), _Lookup(minhashes.reshape(-1), np.tile(own, self._most_values)),
                _Lookup(members, np.repeat(own, sizes)))

    def values_needed(self, item_size: int, found: int) -> int:
        """MinHash values that show a match all but once in 1 / MISSED times.

        The item has at least ``item_size`` shingles and the reduced document ``found``.
        """
        shared = self._containment * item_size
        jaccard = shared / (item_size + found - shared)
        return 1 if jaccard >= 1 else math.ceil(math.log(MISSED) / math.log1p(-jaccard))

    def search(self, text: bytes) -> Iterator[tuple[object, float]]:
        """Key and containment of every item that the text contains."""
        words = text.translate(_PLAIN).split()
        hashes = [window_hashes(words, n) for n in (*self._short, self._size) if n <= len(words)]
        if not hashes or not len(self.known):
            return
        found = np.concatenate(hashes)
        at = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
        found = np.unique(found[self.known[at] == found])
        needed = {k: self.values_needed(least, len(found)) for k, (least, _, _) in enumerate(self._classes)
                  if len(found) >= self._containment * least}  # smaller ones cannot contain an item of the class
        if not len(found) or not needed:
            return
        most = max((n for n in needed.values() if n <= self._most_values), default=0)
        signature = signatures(found, np.zeros(1, np.int64), most)[:, 0]
        candidates: set[int] = set()
        for k, values in needed.items():
            _, by_minhash, by_shingle = self._classes[k]
            candidates |= by_minhash.items_with(signature[:values]) if values <= most else by_shingle.items_with(found)
        for i in sorted(candidates):
            key, members = self._items[i]
            share = np.isin(members, found, assume_unique=True).mean()
            if share >= self._containment:
                yield key, float(share)


def contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text_column: str = "text", size: int = SHINGLE_WORDS,
                 containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Every document that contains a test item: the id column, the item column and ``containment``.

    Shingles are ``size`` consecutive words without ASCII case and punctuation.  Items
    with fewer words must occur whole; empty and null items occur nowhere, and null texts
    contain nothing.  Repeated rows give repeated results; other columns are ignored.
    Each different item text is searched once, in blocks of bounded size, so that any
    number of items and of their copies will do.  Texts are told apart by a 64-bit hash.
    """
    out = StructType([docs.schema[id_column], *StructType.fromDDL("__item bigint, containment double")])
    arrow = to_arrow_schema(out)
    texts = docs.where(F.col(text_column).isNotNull()).select(id_column, F.col(text_column).cast("binary"))
    given = items.where(F.col(item_text_column).isNotNull())
    kept = given.select(F.col(item_text_column).cast("binary").alias("item")).distinct().select(
        F.xxhash64("item").alias("key"), "item")
    total = kept.agg(F.sum(F.octet_length("item"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        own = kept if blocks == 1 else kept.where(F.pmod("key", F.lit(blocks)) == block)
        pairs = [(r[0], bytes(r[1])) for r in own.collect()]

        def search(batches: Iterator[pa.RecordBatch], pairs=pairs) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(pairs, size, containment)
            for batch in batches:
                rows = [(i.as_py(), key, share) for i, text in zip(*batch.columns)
                        for key, share in index.search(text.as_py())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], f.type) for k, f in enumerate(arrow)], schema=arrow)

        part = texts.mapInArrow(search, out)
        found = part if found is None else found.union(part)
    ids = broadcast_if_small(given.select(F.xxhash64(F.col(item_text_column).cast("binary")).alias("__item"),
                                          F.col(item_column).alias("__item_id")))
    return found.join(ids, "__item").select(id_column, F.col("__item_id").alias(item_column), "containment")


def drop_contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      item_text_column: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` that contain no test item, each judged by itself even if its id is null or repeated.

    Null texts contain nothing and stay; an empty table gives no rows.  Only the keys of the
    rejected rows travel, unless they are too many to send to every task.
    """
    keyed = with_row_key(docs, id_column, text_column)
    hit = broadcast_if_small(contaminated(keyed, items.dropDuplicates([item_text_column]), ROW_KEY, text_column,
                                          item_text_column=item_text_column, **settings).select(ROW_KEY).distinct())
    return keyed.join(hit, ROW_KEY, "left_anti").select(*docs.columns)
