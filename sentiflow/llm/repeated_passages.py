"""Removal of passages that occur more than once in a corpus, by a relative Lempel-Ziv parse.

The corpus is cut into reference blocks.  Each text is factored greedily: a factor is a
run of words that also stands at one place of a reference block, and it grows for as
long as that place continues.  Only factors of a fixed number of words, a phrase, or more
count.  A new factor may begin at every word, so phrases that lie across the boundary of
two factors are found as well.

No text meets a block that holds nothing of it.  Every phrase has an anchor, the shorter run of
words in it with the least hash, and equal phrases have equal anchors.  About a tenth of all
places are anchors.  Blocks first compare these, then exchange the phrases whose anchor
occurs a second time, each once for a block however often it occurs there, so that a
passage shared by a third of all texts weighs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sentiflow.llm.passages import window_hashes

PHRASE_WORDS = 35
BLOCK_BYTES = 8 << 20
# Text whose phrases meet in one task.
BUCKET_BYTES = 64 << 20


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _anchors(words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every phrase, and the anchors of the text, each as often as it stands there."""
    size = width // 2 + 1
    runs, choice = window_hashes(words, size), width - size + 1
    if len(runs) < choice:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    anchors = _least(runs, choice)
    # A run is an anchor if it is as great as the greatest anchor of the phrases around it.
    greatest = ~_least(np.pad(~anchors, choice - 1, constant_values=~np.uint64(0)), choice)
    return anchors, runs[greatest == runs]


def _in_order(rows: pa.Table) -> pa.Table:
    """The block's different rows in the order of their texts, the same in every reading, with their number ``n``."""
    keys = ["id", "text", "block"]
    return rows.group_by(keys).aggregate([("n", "sum")]).rename_columns([*keys, "n"]).sort_by("text")


def _list_anchors(width: int):
    """The anchors of a block, those that stand there more than once in two rows."""
    def anchors(table: pa.Table) -> pa.Table:
        table = _in_order(table)
        own = [_anchors(t.as_py().split(), width)[1] for t in table["text"]]
        own += [a for a, n in zip(own, table["n"].to_pylist()) if n > 1]
        found, times = np.unique(np.concatenate(own), return_counts=True)
        found = np.repeat(found, np.minimum(times, 2)).view(np.int64)
        return pa.table({"anchor": found, "block": pa.repeat(table["block"][0], len(found))})
    return anchors


def _places(phrases: list[np.ndarray], n_words: list[int]) -> np.ndarray:
    """Where each phrase begins, in words from the start of the block."""
    first = np.cumsum([0, *n_words])
    return np.concatenate([np.arange(len(p)) + at for p, at in zip(phrases, first)])


def _index_block(width: int, buckets: int):
    """The block's phrases whose anchor is repeated, by equal ranges of their hashes."""
    edges = np.array([b * -(-(1 << 64) // buckets) for b in range(buckets)], np.uint64)

    def index(texts: pa.Table, repeated: pa.Table) -> pa.Table:
        anchors = np.sort(repeated["anchor"].to_numpy().view(np.uint64))
        phrases, n_words, wanted = [], [], []
        for text in _in_order(texts)["text"] if len(anchors) else ():
            words = text.as_py().split()
            own = _anchors(words, width)[0]
            n_words.append(len(words))
            phrases.append(window_hashes(words, width))
            wanted.append(anchors[np.minimum(np.searchsorted(anchors, own), len(anchors) - 1)] == own)
        if phrases:
            keep = np.concatenate(wanted)
            found, first = np.unique(np.concatenate(phrases)[keep], return_index=True)
            places = _places(phrases, n_words)[keep][first]
        else:
            found, places = np.empty(0, np.uint64), np.empty(0, np.int64)
        starts = np.append(np.searchsorted(found, edges), len(found))
        used = np.flatnonzero(np.diff(starts))
        spans = [slice(starts[b], starts[b + 1]) for b in used]
        return pa.table({
            "bucket": pa.array(used, pa.int32()),
            "block": pa.repeat(texts["block"][0], len(used)) if len(used) else pa.array([], pa.int32()),
            "phrases": pa.array([found[s].tobytes() for s in spans], pa.binary()),
            "places": pa.array([places[s].astype(np.uint32).tobytes() for s in spans], pa.binary()),
        })
    return index


def _match_bucket(table: pa.Table) -> pa.Table:
    """For every block, those of its phrases that another block has, and where."""
    table = table.sort_by("block")
    own = [np.frombuffer(p.as_py(), np.uint64) for p in table["phrases"]]
    phrases = np.concatenate(own)
    row = np.repeat(np.arange(len(own)), [len(p) for p in own])
    places = np.frombuffer(b"".join(table["places"].to_pylist()), np.uint32)
    order = np.argsort(phrases, kind="stable")
    begins = np.flatnonzero(np.append(True, np.diff(phrases[order]) != 0))
    sizes = np.diff(np.append(begins, len(order)))
    first, last = order[begins], order[begins + sizes - 1]
    # All blocks refer to the first that has the phrase, so that long factors stay whole; it refers to the last.
    other = np.empty(len(order), np.int64)
    other[order] = np.repeat(first, sizes)
    other[first] = last
    blocks = table["block"].to_numpy().astype(np.int64)
    at = (blocks[row[other]] << 32) + places[other]
    shared = row[other] != row
    ends = np.cumsum([len(p) for p in own])
    spans = [slice(end - len(p), end) for p, end in zip(own, ends)]
    return pa.table({
        "bucket": table["bucket"], "block": table["block"],
        "phrases": pa.array([phrases[s][shared[s]].tobytes() for s in spans], pa.binary()),
        "found_at": pa.array([at[s][shared[s]].tobytes() for s in spans], pa.binary()),
    })


def _references(phrases: np.ndarray, places: np.ndarray, repeated_row: np.ndarray, matches: pa.Table) -> np.ndarray:
    """Another place of every phrase as block * 2**32 + word, or -1: in another block, else in its own."""
    at = np.full(len(phrases), -1, np.int64)
    at[repeated_row] = places[repeated_row]
    order = np.argsort(phrases, kind="stable")
    again = phrases[order[1:]] == phrases[order[:-1]]
    earlier, later = order[:-1][again], order[1:][again]
    at[earlier] = places[later]
    at[later] = places[earlier]
    matches = matches.sort_by("bucket")
    found = np.frombuffer(b"".join(matches["phrases"].to_pylist()), np.uint64)
    if len(found):
        near = np.minimum(np.searchsorted(found, phrases), len(found) - 1)
        elsewhere = found[near] == phrases
        at[elsewhere] = np.frombuffer(b"".join(matches["found_at"].to_pylist()), np.int64)[near[elsewhere]]
    return at


def factors(references: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of each factor of a text: a run of phrases whose references continue each other."""
    known = references >= 0
    grows = known[1:] & known[:-1] & (np.diff(references) == 1)
    return (np.flatnonzero(known & ~np.append(False, grows)[:len(known)]),
            np.flatnonzero(known & ~np.append(grows, False)[:len(known)]) + width)


def _parse_block(width: int, schema: pa.Schema):
    def parse(texts: pa.Table, matches: pa.Table) -> pa.Table:
        texts = _in_order(texts)
        phrases, n_words, plain = [], [], []
        for text in texts["text"]:
            words = text.as_py().split()
            phrases.append(window_hashes(words, width))
            n_words.append(len(words))
            plain.append(b" ".join(words))
        sizes = [len(p) for p in phrases]
        places = _places(phrases, n_words) + (texts["block"][0].as_py() << 32)
        references = _references(np.concatenate(phrases), places, np.repeat(texts["n"].to_numpy() > 1, sizes), matches)
        spans, parsed = [], []
        for k, own in enumerate(np.split(references, np.cumsum(sizes)[:-1])):
            starts, ends = factors(own, width)
            parsed.append([{"start": a, "end": b, "block": at >> 32, "position": at & 0xFFFFFFFF}
                           for a, b, at in zip(starts.tolist(), ends.tolist(), own[starts].tolist())])
            apart = np.flatnonzero(starts[1:] > ends[:-1])
            spans.append([{"start": a, "end": b} for a, b in zip(
                starts[np.append(0, apart + 1)].tolist(), ends[np.append(apart, -1)].tolist())] if len(starts) else [])
            if spans[-1]:
                words, edges = plain[k].split(b" "), [0, *(e for s in spans[-1] for e in s.values()), n_words[k]]
                plain[k] = b" ".join([w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]])
        return pa.table([texts["id"], texts["n"], pa.array(n_words, pa.int64()), pa.array(spans, schema.field(3).type),
                         pa.array(parsed, schema.field(4).type), pa.array(plain, pa.binary()).cast(pa.string())],
                        schema=schema)
    return parse


def _merge_repeated_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch with its repeated rows as one, and their number ``n``."""
    for batch in batches:
        merged = pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([([], "count_all")])
        yield from merged.rename_columns([*batch.schema.names, "n"]).to_batches()


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """Duplicate spans of every text, and the text without them.

    Returns the id column, ``n_words``, ``spans`` (word positions ``start`` and
    ``end``, end exclusive, apart from each other), ``factors`` (the parse: ``start`` and ``end``
    of each factor, and the reference ``block`` and ``position`` where its words also
    stand) and ``kept_text`` (the other words, joined by one space).  A word goes if any
    ``phrase_words`` consecutive words that hold it also start at another place, be it in
    the same text; this is judged on the input, so every copy of a passage goes.  Null texts
    count as empty; repeated rows are copies of each other; texts shorter than a phrase stay
    whole.  Ids are of a simple type.  Other columns are ignored and an empty table gives no
    rows.  Phrases are compared by a 64-bit hash.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks, buckets = (max(least, -(-total // size)) for size in (BLOCK_BYTES, BUCKET_BYTES))
    block = F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int").alias("block")
    rows = texts.select("id", F.col("text").cast("binary").alias("text"), block)
    placed = rows.mapInArrow(_merge_repeated_rows, StructType([*rows.schema.fields, *StructType.fromDDL("n bigint")]))
    anchors = placed.groupBy("block").applyInArrow(_list_anchors(phrase_words), "anchor bigint, block int").repartition("anchor")
    # Counting the blocks, not the rows, keeps both readings of the anchors alike, so that Spark makes them once.
    repeated = anchors.groupBy("anchor").agg(F.count("block").alias("times")).where("times > 1").select("anchor")
    matches = (placed.groupBy("block").cogroup(anchors.join(repeated, "anchor").groupBy("block"))
               .applyInArrow(_index_block(phrase_words, buckets), "bucket int, block int, phrases binary, places binary")
               .groupBy("bucket").applyInArrow(_match_bucket, "bucket int, block int, phrases binary, found_at binary"))
    out = StructType([texts.schema["id"], *StructType.fromDDL(
        "n bigint, n_words bigint, spans array<struct<start:bigint,end:bigint>>, "
        "factors array<struct<start:bigint,end:bigint,block:bigint,position:bigint>>, kept_text string")])
    parsed = (placed.groupBy("block").cogroup(matches.groupBy("block"))
              .applyInArrow(_parse_block(phrase_words, to_arrow_schema(out)), out))
    return (parsed.withColumn("n", F.explode(F.sequence(F.lit(1), "n"))).drop("n")
            .withColumnRenamed("id", id_column))
