import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from sentiflow.operators import batches, counting, timeline
from sentiflow.operators.ranking import with_global_rank


def lines_df(spark, lines, t0=dt.datetime(2024, 1, 1), step_ms=300):
    rows = [(i, t0 + dt.timedelta(milliseconds=step_ms * i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, received_at timestamp, line string")


def py_words(line):
    body = line.lower().rstrip(" ")
    if body == "" and line != "":
        return []
    return body.split(" ")


def random_lines(seed, n):
    # Made-up lines with a skewed vocabulary, blanks and a repeated line.
    rnd = random.Random(seed)
    vocab = ["the", "a", "good", "bad", "Day", "day!", "x\ty", "", "night"] + [f"w{i}" for i in range(40)]
    out = []
    for i in range(n):
        if i % 17 == 0:
            out.append("RT @viral: the good day")
        elif i % 23 == 0:
            out.append(rnd.choice(["", "   ", " \t"]))
        else:
            out.append(" ".join(rnd.choice(vocab[:12]) if rnd.random() < .6 else rnd.choice(vocab)
                                for _ in range(rnd.randint(1, 8))))
    return out


def test_word_counts_and_rank(spark):
    lines = random_lines(1, 400)
    exact = Counter(w for line in lines for w in py_words(line))
    df = lines_df(spark, lines)
    counts = counting.word_counts(df)
    assert {r.word: r["count"] for r in counts.collect()} == dict(exact)
    expected = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    ranked = sorted((r["rank"], r.word, r["count"]) for r in counting.rank_words(counts).collect())
    assert ranked == [(i + 1, w, c) for i, (w, c) in enumerate(expected)]
    top = [(r["rank"], r.word, r["count"]) for r in counting.top_words(counts, 10).orderBy("rank").collect()]
    assert top == ranked[:10]


def test_global_rank_over_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("g"), F.col("id"))
    ranked = with_global_rank(df.repartition(7), [F.desc("g"), F.asc("id")])
    got = [r.id for r in ranked.orderBy("rank").collect()]
    assert got == [r.id for r in df.orderBy(F.desc("g"), "id").collect()]
    assert ranked.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first() == (1, 5000, 5000)


def test_approximate_words_within_bounds(spark):
    lines = random_lines(2, 3000)
    exact = Counter(w for line in lines for w in py_words(line))
    n = sum(exact.values())
    words = counting.line_words(lines_df(spark, lines).repartition(5))
    approx = counting.approximate_top_words(words, 10, capacity=20).collect()
    c10 = sorted(exact.values(), reverse=True)[9]
    for r in approx:
        assert abs(r.est_count - exact[r.word]) <= n / 21 + 1e-9
    est = counting.distinct_word_estimate(words).first().n_words
    assert abs(est - len(exact)) <= 0.02 * len(exact)
    listed = {r.word for r in counting.approximate_top_words(words, 10).collect()}
    assert {w for w, c in exact.items() if c > c10 + 0.002 * n} <= listed
    assert all(exact[w] >= c10 - 0.002 * n for w in listed)


def test_batches(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(3, t0 + dt.timedelta(milliseconds=900), "late but first"),
            (1, t0 + dt.timedelta(milliseconds=950), "a"), (2, t0 + dt.timedelta(milliseconds=950), "b"),
            (2, t0 + dt.timedelta(milliseconds=950), "b"), (4, t0 + dt.timedelta(seconds=5), "")]
    df = spark.createDataFrame(rows, "line_id bigint, received_at timestamp, line string")
    assert sorted(tuple(r) for r in batches.batches_with_lines(df).collect()) == [
        (t0, 4), (t0 + dt.timedelta(seconds=5), 1)]
    assert sorted(tuple(r) for r in batches.first_per_batch(df).collect()) == [
        (t0, 3, "late but first"), (t0 + dt.timedelta(seconds=5), 4, "")]
    preview = sorted(tuple(r) for r in batches.batch_preview(df, 3).collect())
    assert [p[1:3] for p in preview] == [(1, 3), (2, 1), (3, 2), (1, 4)]


def brute_force_timeline(rows, k=10):
    out = []
    for sec in sorted({ts.replace(microsecond=0) for _, ts, _ in rows}):
        limit = sec + dt.timedelta(seconds=1)
        c = Counter(w for _, ts, line in rows if ts < limit for w in py_words(line))
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:k]
        out += [(sec, i + 1, w, n) for i, (w, n) in enumerate(ranked)]
    return sorted(out)


def test_running_top_words_matches_brute_force(spark):
    rnd = random.Random(3)
    t0 = dt.datetime(2024, 1, 1)
    lines = random_lines(4, 600)
    rows = []
    for i, line in enumerate(lines):
        ts = t0 + dt.timedelta(milliseconds=rnd.randint(0, 120_000))
        rows.append((i, ts, line))
        if i % 40 == 0:
            rows.append((i, ts, line))  # a re-delivered copy
    df = spark.createDataFrame(rows, "line_id bigint, received_at timestamp, line string")
    got = sorted(tuple(r) for r in timeline.running_top_words(df, 10, guides=12).collect())
    assert got == brute_force_timeline(rows)


def test_timeline_with_rows_that_lack_a_time_or_a_line(spark):
    """A second without words is a batch too; lines without a time count nowhere."""
    t0 = dt.datetime(2024, 1, 1)
    rows = [(0, t0, "b a b"), (0, t0, "b a b"), (1, t0 + dt.timedelta(seconds=3), "c c c c c"),
            (2, t0 + dt.timedelta(days=3), " "), (3, t0 + dt.timedelta(days=9), "a d  d")]
    odd = rows + [(4, None, "z z z z z z z"), (5, t0 + dt.timedelta(days=5), None)]
    schema = "line_id bigint, received_at timestamp, line string"
    got = sorted(tuple(r) for r in timeline.running_top_words(spark.createDataFrame(odd, schema), 2, guides=3).collect())
    assert got == brute_force_timeline(rows + [(5, t0 + dt.timedelta(days=5), " ")], 2)
    assert timeline.running_top_words(spark.createDataFrame([], schema)).count() == 0


def test_timeline_drops_words_that_can_lead_no_more(spark):
    """Once two words have more than a word's total, its occurrences are neither counted nor joined by count."""
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i, t0 + dt.timedelta(seconds=i), f"a b w{i // 2}" + " c" * (i == 0)) for i in range(40)]
    lines = spark.createDataFrame(rows, "line_id bigint, received_at timestamp, line string")
    top = timeline.running_top_words(lines, 2, guides=3)
    assert sorted(tuple(r) for r in top.collect()) == brute_force_timeline(rows, 2)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning(cum" not in plan

    words = lines.select(batches.batch_second().alias("batch_time"), F.explode(F.split("line", " ")).alias("word"))
    guide_words = spark.createDataFrame([("a",), ("b",), ("c",)], "word string")
    kept = timeline._while_it_matters(words, words, counting.word_counts(lines), guide_words, 2)
    assert Counter(r.word for r in kept.collect()) == {"a": 40, "b": 40, "c": 1, "w0": 2, "w1": 1}
