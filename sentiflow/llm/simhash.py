"""SimHash near-duplicates, found by pigeonring filtering.

A 64-bit fingerprint is cut into a ring of eight segments.  If two fingerprints
differ in at most ``k`` bits, then from at least one segment onwards every chain
of ``l`` consecutive segments differs in at most ``l * k / 8`` bits.  For ``k`` = 3
the first two segments of that chain are equal and the next three differ in one
bit at most, so two of those three are equal as well: candidates must agree on 32
bits before their chains and then their full distance are looked at.
"""

from __future__ import annotations

from itertools import groupby, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.arrow_text import text_struct
from sentiflow.llm.components import connected_components
from sentiflow.llm.row_keys import ROW_KEY, with_row_key
from sentiflow.session import materialize

SEGMENTS = 8
SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Shingles whose bits are summed at once, to bound the memory of a very long text.
_BLOCK = 1 << 16


def fingerprint_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text as a signed integer.

    Bit ``i`` is set if it is set in more than half of the XXH64 hashes of the
    text's shingles, repeats included.  Words end at ASCII white space, and A-Z
    count as a-z.  A text with fewer words than a shingle has one shingle, the
    whole sequence; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, total)
    set_in = np.zeros(64, np.int64)
    for at in range(0, total, _BLOCK):
        bits = np.unpackbits(hashes[at: at + _BLOCK].astype(">u8").view(np.uint8)).reshape(-1, 64)
        set_in += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_in * 2 > total).tobytes(), "big", signed=True)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a bigint; a null text counts as empty."""
    return text_struct(text, "f bigint", lambda: lambda t: (fingerprint_of(t, shingle_words),))["f"]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _ring_mask(segments) -> int:
    width = 64 // SEGMENTS
    return _signed(sum(((1 << width) - 1) << (width * (s % SEGMENTS)) for s in segments))


def _chain_tables(max_bits: int) -> list[tuple[int, int]]:
    """(first segment, mask of bits that must agree) for every way a chain can begin."""
    budgets = [(length * max_bits) // SEGMENTS for length in range(1, SEGMENTS + 1)]
    runs = [len(list(g)) for _, g in groupby(budgets)]
    equal = runs[0] if budgets[0] == 0 else 0
    near = budgets.count(1)
    tables = []
    for first in range(SEGMENTS):
        fixed = list(range(first, first + equal))
        nearby = range(first + equal, first + equal + near)
        for differing in nearby or [None]:
            tables.append((first, _ring_mask(fixed + [s for s in nearby if s != differing])))
    return tables


def similar_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct values in column ``fingerprint`` that differ in at most ``max_bits`` bits.

    ``max_bits`` must lie below the number of segments.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be from 0 to {SEGMENTS - 1}")
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.lit(first).alias("first"), F.lit(mask).alias("mask"))
                       for i, (first, mask) in enumerate(_chain_tables(max_bits))])
    keyed = (fingerprints.select("fingerprint", F.explode(tables).alias("t"))
             .select(F.col("t.table").alias("table"), F.col("t.first").alias("first"),
                     F.col("fingerprint").bitwiseAND(F.col("t.mask")).alias("key"), "fingerprint"))
    left = keyed.withColumnRenamed("fingerprint", "a")
    right = keyed.select("table", "key", F.col("fingerprint").alias("b"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    chains_hold = F.lit(True)
    for length in range(2, SEGMENTS):
        masks = F.array(*[F.lit(_ring_mask(range(s, s + length))) for s in range(SEGMENTS)])
        in_chain = F.bit_count(differing.bitwiseAND(F.get(masks, F.col("first"))))
        chains_hold = chains_hold & (in_chain <= (length * max_bits) // SEGMENTS)
    return (left.join(right, ["table", "key"]).where(F.col("a") < F.col("b"))
            .where(chains_hold).where(F.bit_count(differing) <= max_bits)
            .select("a", "b").distinct())


def simhash_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The near-duplicate group of every row: the id column, ``fingerprint`` and ``component_id``.

    Two texts are linked if their fingerprints differ in at most ``max_bits`` bits;
    a group is all that links reach, and ``component_id`` is its smallest id.  Equal
    fingerprints are reduced to one before pairs are looked for, so a group of
    copies costs no more than one text.  Repeated rows are repeated in the result, an
    empty table gives no rows, null ids are never the smallest, and other columns are ignored.
    """
    prints = materialize(docs.select(F.col(id_column).alias("id"),
                                     simhash(F.col(text_column), shingle_words).alias("fingerprint")))
    smallest = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    links = similar_fingerprints(smallest, max_bits)
    roots = connected_components(links).withColumnRenamed("vertex", "fingerprint")
    linked = smallest.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = linked.groupBy("root").agg(F.min("id").alias("component_id"))
    members = linked.join(groups, "root").select("fingerprint", "component_id")
    return (prints.join(members, "fingerprint")
            .select(F.col("id").alias(id_column), "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the row with the smallest id stays.

    Columns stay as they are.  If several rows of a group share that id one of them stays;
    a row without an id stays only if no row of its group has one.
    """
    keyed = with_row_key(docs, id_column, text_column)
    kept = (simhash_groups(keyed, ROW_KEY, text_column, shingle_words, max_bits)
            .where(F.col(ROW_KEY) == F.col("component_id")).select(ROW_KEY).distinct())
    return keyed.join(kept, ROW_KEY, "left_semi").dropDuplicates([ROW_KEY]).select(*docs.columns)
