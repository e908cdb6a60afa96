"""What the model and the stream say: laws, hand-worked values and brute force on small made-up tables."""

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sentiflow.operators import phrases, trends
from sentiflow.plans import insight_jobs, training_jobs

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def lines_at(spark, rows):
    return spark.createDataFrame([(i, T0 + dt.timedelta(hours=h), line) for i, (h, line) in enumerate(rows)],
                                 "line_id long, received_at timestamp, line string")


def test_weights_score_like_the_model(spark, tables_dir):
    weights = insight_jobs.model_term_weights(spark, tables_dir)
    assert weights.count() == training_jobs.train_logistic(spark, tables_dir).first().n_terms
    scored = training_jobs.holdout_predictions(spark, tables_dir).select("text", "prediction").distinct()
    odds = insight_jobs.log_odds(scored, "text", "text", weights)
    rows = scored.join(odds, "text").collect()
    assert len(rows) == scored.count() and all((r.log_odds > 0) == (r.prediction == 1.0) for r in rows)


def test_unknown_tokens(spark):
    lines = lines_at(spark, [(0, "Good  day"), (.5, "good!"), (.9, "\t"), (1, "\t"), (2, "")])
    found = insight_jobs.unknown_token_share(lines, ["good", "day"]).orderBy("hour").collect()
    assert [tuple(r)[1:] for r in found] == [(3, 2, 4, 2, .5), (1, 1, 0, 0, None), (1, 1, 1, 1, 1.0)]
    assert insight_jobs.unknown_token_share(lines, []).agg(F.sum("n_blind_lines")).first()[0] == 5


def test_hashtags(spark):
    row = spark.createDataFrame([("Go #Fun! #fun ##a_1 x#b-c # d #é́x#́",)], "line string")
    assert row.select(insight_jobs.hashtags("line")).first()[0] == ["#fun", "#a_1", "#b", "#é́x"]


def test_hashtag_sentiment_counts_each_line_once(spark, tables_dir):
    predicted = {r.line_id: r.prediction for r in training_jobs.score_batch(spark, tables_dir).collect()}
    lines = {r.line_id: r.line for r in spark.read.parquet(f"{tables_dir}/tweet_lines.parquet").collect()}
    n, positive = Counter(), Counter()
    for line_id, line in lines.items():
        for tag in {w for w in line.lower().replace("#", " #").split() if w.startswith("#")}:
            tag = "#" + "".join(c if c.isalnum() or c == "_" else " " for c in tag[1:] + " ").split(" ")[0]
            n[tag] += tag != "#"
            positive[tag] += tag != "#" and predicted[line_id] == 1.0
    found = insight_jobs.hashtag_sentiment(spark, tables_dir).collect()
    plain = {r.hashtag for r in found if r.hashtag.isascii()}
    assert len(plain) > 3 and {(r.hashtag, r.n_lines, r.n_positive) for r in found if r.hashtag in plain} == {
        (t, n[t], positive[t]) for t in plain}


def test_log_likelihood_ratio(spark):
    row = spark.createDataFrame([(10, 20, 10, 100), (2, 10, 20, 100), (5, 5, 5, 5)], "a long, r long, c long, n long")
    scores = row.select(phrases.log_likelihood_ratio(*map(F.col, "arcn"))).collect()
    assert [round(s[0], 4) for s in scores] == [37.2907, 0.0, 0.0]
    assert phrases.significant_bigrams(spark.createDataFrame([], "b array<string>"), "b").count() == 0


def test_phrases_count_words_over_rare_bigrams_too(spark):
    """Null rows, null bigrams and repeated rows count as before; the totals of words need every bigram."""
    rows = [["a b", "b c"]] * 3 + [["a b", "a b", "a d"], ["x b"], ["e f", "g h", " i"], [" i", " i"], [None, "j k"], [], None]
    found = phrases.significant_bigrams(spark.createDataFrame([(r,) for r in rows], "b array<string>"), "b", 2, 0.0)
    counts = Counter(b for r in rows for b in r or [])
    n = counts.total()
    expected = {}
    for phrase in ("a b", "b c", " i"):
        first, second = phrase.split(" ")
        expected[phrase] = (counts[phrase], sum(phrase in (r or []) for r in rows),
                            sum(c for b, c in counts.items() if b and b.split(" ")[0] == first)
                            * sum(c for b, c in counts.items() if b and b.split(" ")[1] == second) / n)
    assert {r.phrase: (r["count"], r.n_rows, r.expected) for r in found.collect()} == expected


def test_phrases_send_sums_of_words_not_all_bigrams(spark):
    """Between tasks go the sums of words and the common bigrams, never every bigram once more."""
    docs = spark.createDataFrame([(["a b", "b c"],)] * 3, "b array<string>")
    plan = phrases.significant_bigrams(docs, "b")._jdf.queryExecution().executedPlan().toString().splitlines()
    sent = [below for line, below in zip(plan, plan[1:]) if "Exchange hashpartitioning" in line]
    assert len(sent) == 4 and all("partial_sum" in s or "doc_freq" in s for s in sent)


def test_fading_scores(spark):
    found = trends.trending_words(lines_at(spark, [(1, "The sun sea"), (2.5, "sea")])).orderBy("as_of", "rank").collect()
    assert [(r.as_of.astimezone(UTC).hour if r.as_of.tzinfo else r.as_of.hour, r.word, round(r.score, 6)) for r in found] == [
        (2, "sea", .5), (2, "sun", .5), (3, "sea", .957107), (3, "sun", .25)]


def test_trends_equal_brute_force_through_quiet_hours(spark):
    """Words that faded long ago still fill the ranks of an hour with few others."""
    rows = [(0.1 * i, f"w{i % 13} w{i % 7} the") for i in range(60)] + [(30.5, "late"), (31.2, "the"), (300.25, "w3 anew")]
    found = {(r.as_of.replace(tzinfo=None), r["rank"]): (r.word, r.score)
             for r in trends.trending_words(lines_at(spark, rows), 5).collect()}
    expected = {}
    for hour in sorted({math.floor(h) for h, _ in rows}):
        scores = Counter()
        for h, line in rows:
            for word in line.split():
                if h < hour + 1 and word != "the":
                    scores[word] += .5 ** (hour + 1 - h)
        ranked = sorted(scores.items(), key=lambda ws: (-round(ws[1], 3), ws[0]))[:5]
        expected |= {((T0 + dt.timedelta(hours=hour + 1)).replace(tzinfo=None), i + 1): ws for i, ws in enumerate(ranked)}
    assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in expected.items()}
    assert all(v[1] == pytest.approx(expected[k][1], rel=1e-6) for k, v in found.items())


@pytest.mark.parametrize("tracked", [60, 10_000])
def test_summaries_keep_their_error_bound(spark, tables_dir, tracked):
    lines = spark.read.parquet(f"{tables_dir}/tweet_lines.parquet")
    # Summaries of two halves of the lines, stored apart.
    summaries = trends.hourly_summaries(lines.where("line_id % 2 = 0"), tracked).union(
        trends.hourly_summaries(lines.where("line_id % 2 = 1"), tracked))
    first = lines.agg(F.min(trends.hour_number())).first()[0]
    spans = [(first, first + 5), (first + 3, first + 40)]
    found = trends.top_words_of_spans(summaries, spark.createDataFrame(spans, "hour long, end long"), 10, tracked).collect()
    words = trends.line_words(lines.withColumn("h", trends.hour_number()), keep=("h",)).collect()
    error = 3.5 / (2 ** math.ceil(math.log2(tracked / .75)))
    for start, end in spans:
        exact = Counter(r.word for r in words if start <= r.h < end)
        n, own = sum(exact.values()), [r for r in found if r.period_end.timestamp() == end * 3600]
        tenth = exact.most_common(10)[-1][1]
        # A sketch leaves out words that it cannot tell from rarer ones; the usual size knows all ten.
        assert [r["rank"] for r in own] == list(range(1, 1 + (10 if tracked > 1000 else len(own))))
        assert {r.n_words for r in own} == {n}
        assert all(abs(r.est_count - exact[r.word]) <= error * n for r in own)
        assert all(exact[r.word] >= tenth - 2 * error * n for r in own)
        assert {w for w, c in exact.items() if c > tenth + 2 * error * n} <= {r.word for r in own}
