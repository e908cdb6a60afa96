"""Jobs on the odd tables (nulls, repeated rows, repeated keys) against independent computations."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from sentiflow.plans import text_jobs, training_jobs


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit, as a signed integer (the public algorithm, for cross-checking)."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def mix(k):
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        return (k * c2) & mask

    h, n = seed, len(data)
    body = n - n % 4
    for i in range(0, body, 4):
        h ^= mix(int.from_bytes(data[i:i + 4], "little"))
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    if n % 4:
        h ^= mix(int.from_bytes(data[body:], "little"))
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def bucket_of(token: str) -> int:
    return murmur3_32(token.encode("utf-8")) % (1 << 18)


def test_murmur_anchors():
    assert [bucket_of(t) for t in ("good", "day", "café")] == [113432, 254061, 245197]


def test_hashing_tf_matches_murmur3(spark, odd_dir):
    tokens = {r.line_id: r.words for r in text_jobs.tokenize(spark, odd_dir).collect()}
    expected = {}
    for line_id, words in tokens.items():
        for w in words:
            key = (line_id, bucket_of(w))
            expected[key] = expected.get(key, 0) + 1
    got = {(r.line_id, r.bucket): r.term_count for r in text_jobs.hashing_tf(spark, odd_dir).collect()}
    assert got == expected


def test_split_buckets_match_md5(spark, odd_dir):
    rows = training_jobs.train_test_split(spark, odd_dir).collect()
    for r in rows:
        want = int(hashlib.md5(f"42:{r.text}".encode("utf-8")).hexdigest()[:8], 16) % 100
        assert r.bucket == want and r.side == ("train" if want < 80 else "test")
    sides = {}
    for r in rows:
        sides.setdefault(r.text, set()).add(r.side)
    assert all(len(s) == 1 for s in sides.values())


def test_csv_rejects_partition_data_lines(spark, odd_dir):
    scan = training_jobs.labeled_csv_scan(spark, odd_dir)
    rejects = training_jobs.training_row_rejects(spark, odd_dir)
    kept = scan.where(F.col("label").isin(0.0, 1.0) & ~F.isnan("label")
                      & F.col("original_text").isNotNull())
    keys = ["file_name", "line_no"]
    assert kept.join(rejects, keys).count() == 0
    assert kept.count() + rejects.count() == scan.count()
    assert scan.where("line_no = 1").count() == 0
