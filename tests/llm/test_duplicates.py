import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sentiflow.llm import components, repeated_passages, simhash, site_lines

SCHEMA = "doc_id long, text string, component_id string, id string"


def docs(spark, texts, first=0):
    """Documents with further columns whose names clash with those the operators use."""
    return spark.createDataFrame([(first + i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)


def words(chance, n, vocabulary=5000):
    return [f"w{chance.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts with near copies, exact copies, shared passages, and odd ones."""
    chance = random.Random(7)
    shared = words(chance, 50)
    texts = [None, "", " \n\t", "one", "one", "One two", "a " * 200]
    for _ in range(30):
        own = words(chance, chance.randrange(5, 120))
        texts += [" ".join(own), "\n".join(own), " ".join([*own[:-1], "changed"]),
                  " ".join([*own, *shared[:chance.randrange(30, 50)], *own[:3]])]
    return texts


def plain_fingerprint(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not own:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(own[i:i + 3]), 42) for i in range(max(1, len(own) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark, corpus):
    prints = [plain_fingerprint(t) for t in corpus]
    root = list(range(len(corpus)))
    for _ in root:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id)
             for r in simhash.simhash_groups(docs(spark, corpus)).collect()}
    assert found == {i: (prints[i], root[i]) for i in range(len(corpus))}
    kept = simhash.drop_near_duplicates(docs(spark, corpus).union(docs(spark, corpus[:9])))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root)) and kept.columns[0] == "doc_id"


@pytest.mark.parametrize("bits", [0, 1, 3, 5, 7])
def test_pigeonring_loses_no_pair(spark, bits):
    chance = random.Random(bits)
    values = {chance.getrandbits(64) for _ in range(60)}
    values |= {v ^ sum(1 << b for b in chance.sample(range(64), n)) for v in list(values) for n in range(1, 9)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    array = np.array(signed, np.int64).view(np.uint64)
    near = np.argwhere(np.bitwise_count(array[:, None] ^ array) <= bits)
    pairs = simhash.similar_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), bits)
    assert {tuple(p) for p in pairs.collect()} == {(signed[a], signed[b]) for a, b in near if a < b}


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {
        *((i, 0) for i in range(41)), *((i, 100) for i in range(100, 140)), (200, 200), (201, 200)}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("width", [5, 35])
def test_repeated_passages_equal_brute_force(spark, corpus, width):
    own = [(t or "").split() for t in corpus]
    times = Counter(tuple(w[i:i + width]) for w in own for i in range(len(w) - width + 1))
    expected = {}
    for doc_id, w in enumerate(own):
        gone = {k for i in range(len(w) - width + 1) if times[tuple(w[i:i + width])] > 1 for k in range(i, i + width)}
        expected[doc_id] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    found = {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.spans), r.kept_text)
             for r in repeated_passages.repeated_passages(docs(spark, corpus), phrase_words=width).collect()}
    assert found == expected
    assert repeated_passages.repeated_passages(docs(spark, ["x"]).limit(0)).count() == 0


def test_factors_stand_at_their_reference(spark, corpus):
    rows = docs(spark, [*corpus, "b " * 40, "own " + "c d " * 9])
    rows = rows.union(rows.where("doc_id > 60")).union(rows.where("doc_id > 60"))
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit(""))
    placed = rows.select("doc_id", text.alias("text"), F.pmod(F.xxhash64("doc_id", text), F.lit(blocks)).alias("block"))
    own, reference = {}, {}
    for r in sorted(placed.distinct().collect(), key=lambda r: r.text.encode()):
        own[r.doc_id] = r.block, len(reference.setdefault(r.block, [])), r.text.split()
        reference[r.block] += r.text.split()
    found = repeated_passages.repeated_passages(rows, phrase_words=5).collect()
    assert Counter(r.doc_id for r in found) == Counter(r.doc_id for r in rows.collect())
    for r in found:
        block, first, text_words = own[r.doc_id]
        for f in r.factors:
            assert f.end - f.start >= 5
            assert text_words[f.start:f.end] == reference[f.block][f.position:f.position + f.end - f.start]
            assert (f.block, f.position) != (block, first + f.start) or r.doc_id > 60
        assert {k for f in r.factors for k in range(f.start, f.end)} == {k for s in r.spans for k in range(s.start, s.end)}
        if r.doc_id > 60 and r.n_words >= 5:  # repeated rows are covered whole
            assert [(s.start, s.end) for s in r.spans] == [(0, r.n_words)]


def test_site_boilerplate(spark):
    pages = [(i, "a.example", f"Menu \nstory {i}\n\nlong text number {i} of this page", "s") for i in range(30)]
    pages += [(i, "b.example", "the same page\neverywhere", "s") for i in range(100, 130)]  # copies: not a frame
    pages += [(200, None, "Menu", "s"), (201, "a.example", None, None), (202, "c.example", "Menu\nrest", "s")]
    table = spark.createDataFrame(pages, "doc_id long, source string, text string, site string")
    cleaned = {r.doc_id: r.text for r in site_lines.drop_boilerplate_lines(table).collect()}
    assert cleaned[3] == "story 3\n\nlong text number 3 of this page"
    assert all(cleaned[i] == text for i, _, text, _ in pages if i >= 100) and len(cleaned) == len(pages)
    assert site_lines.drop_boilerplate_lines(table.limit(0)).columns == table.columns
    hosts = spark.createDataFrame([("HTTPS://u@WWW.x.example:80/a?b",), ("nothing",), (None,)], "url string")
    assert [r[0] for r in hosts.select(site_lines.host_of(F.col("url"))).collect()] == ["www.x.example", None, None]


def test_frame_on_few_of_a_sites_pages(spark):
    pages = [(i, "a.example", "Menu\n" * (i < 12) + f"story {i}, told at some length") for i in range(150)]
    table = spark.createDataFrame(pages, "doc_id long, source string, text string")
    cleaned = site_lines.drop_boilerplate_lines(table)
    assert {r.text for r in cleaned.collect()} == {f"story {i}, told at some length" for i in range(150)}


def test_frame_of_a_small_site(spark):
    pages = [(i, "a.example", f"Menu\nstory {i}, told at some length") for i in range(5)]
    pages += [(i, "b.example", f"Menu\nstory {i}, told at some length") for i in range(5, 7)]  # two make no pattern
    table = spark.createDataFrame(pages, "doc_id long, source string, text string")
    cleaned = {r.doc_id: r.text for r in site_lines.drop_boilerplate_lines(table).collect()}
    assert cleaned == {i: text.removeprefix("Menu\n") if i < 5 else text for i, _, text in pages}


def test_frames_of_short_and_of_copied_pages(spark):
    frame = "Menu of this site, with all its many entries"
    pages = [(i, "a.example", f"{frame}\nstory {i}\n{frame}") for i in range(20)]
    pages += [(i, "a.example", f"{frame}\nprinted again\nand again\n{frame}") for i in range(20, 40)]
    table = spark.createDataFrame(pages, "doc_id long, source string, text string")
    cleaned = {r.doc_id: r.text for r in site_lines.drop_boilerplate_lines(table).collect()}
    assert cleaned == {i: f"story {i}" if i < 20 else "printed again\nand again" for i in range(40)}


def test_near_copies_on_a_small_site_keep_their_lines(spark):
    story = [f"line {k} of a story that is told three times" for k in range(10)]
    pages = [(i, "a.example", "\n".join([*story[:i], f"changed {i}", *story[i:]])) for i in range(3)]
    pages += [(i, "a.example", f"page {i} of its own\nwith more {i}") for i in range(3, 50)]
    table = spark.createDataFrame(pages, "doc_id long, source string, text string")
    assert {r.doc_id: r.text for r in site_lines.drop_boilerplate_lines(table).collect()} == {i: t for i, _, t in pages}


def test_boilerplate_equals_brute_force(spark):
    """Frames on some of a site's pages, and a third of all pages nearly the same."""
    chance = random.Random(4)
    pages = []
    for i in range(900):
        site = f"s{i % 3}"
        lines = [f"{site} frame {k}" for k in range(4) if chance.random() < (.02, .04, .2, .6)[k]]
        lines += [f"own line {i} {k}" for k in range(6)] if i % 9 > 2 else [f"told by many {k}" for k in range(30)] + [f"but {i}"]
        pages.append((i, site, "\n".join(lines)))
    cut = {f"{site} frame {k}" for site in ("s0", "s1", "s2") for k in range(4)
           if 1 + sum(f"{site} frame {k}" in t.split("\n") for _, _, t in pages if "many" not in t) > 15 + 1.3 * (300 * .05 * .95) ** .5 + .5}
    table = spark.createDataFrame(pages, "doc_id long, source string, text string")
    assert {r.doc_id: r.text for r in site_lines.drop_boilerplate_lines(table).collect()} == {
        i: "\n".join(line for line in t.split("\n") if line not in cut) for i, _, t in pages} and len(cut) == 6
