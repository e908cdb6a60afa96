"""Leading words of a stream over time: by fading counts, and of any span of whole hours.

* ``trending_words`` - at the end of every hour, words ranked by counts that halve every hour.
* ``hourly_summaries`` and ``top_words_of_spans`` - one small sketch for each hour, stored once;
  any span of hours is answered by merging its sketches, without the lines.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.functions.text import remove_stop_words, split_words
from sentiflow.operators.counting import line_words
from sentiflow.session import broadcast_if_small, materialize

HOUR_SECONDS = 3600
# Occurrences this many hours old weigh less than 1e-30 each: no double notices them.
FADED_HOURS = 100
# Scores are ranked by so many decimals.
SCORE_DECIMALS = 3
# Words a summary tracks.  An estimate is off by at most 3.5 / 16,384 = 0.02 % of all words.
TRACKED_WORDS = 10_000


def hour_number(ts: Column | str = "received_at") -> Column:
    """Whole hours since 1970."""
    return F.floor(F.unix_seconds(ts) / HOUR_SECONDS)


def hour_start(number: Column) -> Column:
    return F.timestamp_seconds(number * HOUR_SECONDS)


# ---------------------------------------------------------------- trending words

def _fading_scores(lines: DataFrame) -> DataFrame:
    """hour, word, score, until: each word's score at the end of every hour that has it.

    ``until`` is the last hour before the word's next one.
    """
    words = lines.select("received_at", F.explode(remove_stop_words(split_words("line"))).alias("word")).where("word <> ''")
    age = hour_number() + 1 - F.unix_micros("received_at") / (HOUR_SECONDS * 1e6)
    by_hour = words.groupBy("word", hour_number().alias("hour")).agg(F.sum(F.pow(F.lit(0.5), age)).alias("weight"))
    of_word = Window.partitionBy("word").orderBy("hour")
    recent = F.collect_list(F.struct("hour", "weight")).over(of_word.rangeBetween(-FADED_HOURS, 0))
    return (by_hour.select("word", "hour", recent.alias("recent"), (F.lead("hour").over(of_word) - 1).alias("until"))
            .select("word", "hour", "until", F.aggregate(
                "recent", F.lit(0.0), lambda s, r: s + r["weight"] * F.pow(F.lit(0.5), F.col("hour") - r["hour"])).alias("score")))


def trending_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """as_of, rank, word, score: the ``k`` leading words at the end of every hour with lines.

    An occurrence counts 1 when it is received and half as much with every hour that
    passes.  Empty and stop words are left out; ties (by three decimals) go by word.
    Between its occurrences a word's score only fades, so it is followed no longer than
    it can be seen in three decimals.  Only where fewer than ``k`` words can be seen, the
    first of the faded ones fill the ranks.
    """
    scores = materialize(_fading_scores(lines))
    seen = materialize(lines.select(hour_number().alias("at")).distinct())
    # The k-th score among the words of an hour: nothing below it can lead there.
    in_hour = Window.partitionBy("hour").orderBy(F.desc("score"))
    floors = (scores.withColumn("place", F.row_number().over(in_hour)).where(F.col("place") <= k)
              .groupBy("hour").agg(F.when(F.max("place") == k, F.min("score")).alias("floor")))
    hours = broadcast_if_small(seen.join(floors.withColumnRenamed("hour", "at"), "at", "left"))
    least = 0.5 * 10.0 ** -SCORE_DECIMALS
    fades = F.col("hour") + F.floor(F.log2(F.col("score") / least))
    last = seen.agg(F.max("at")).first()[0]
    until = F.coalesce("until", F.lit(last))

    def at(hour: Column) -> Column:
        return F.col("score") * F.pow(F.lit(0.5), hour - F.col("hour"))

    rounded = F.round("score", SCORE_DECIMALS)
    visible = (scores.select("word", "score", "hour", F.explode(F.sequence("hour", F.least(until, fades))).alias("at"))
               .select("word", "at", at(F.col("at")).alias("score")).join(hours, "at")
               .where(F.col("floor").isNull() | (rounded >= F.round("floor", SCORE_DECIMALS))).select("at", "word", "score"))
    ranks = Window.partitionBy("at").orderBy(F.desc(rounded), "word")
    top = materialize(visible.withColumn("rank", F.row_number().over(ranks).cast("bigint")).where(F.col("rank") <= k))
    quiet = [r[0] for r in seen.join(top.where(F.col("rank") == k), "at", "left_anti").collect()]  # some hours at most
    if quiet:
        gone = F.filter(F.array(*map(F.lit, quiet)), lambda q: (q > fades) & (q <= until))
        faded = (scores.select("word", "score", "hour", F.explode(gone).alias("at"))
                 .select("at", "word", at(F.col("at")).alias("score")))
        first = Window.partitionBy("at").orderBy("word")
        faded = faded.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k).drop("place")
        top = (top.drop("rank").unionByName(faded).withColumn("rank", F.row_number().over(ranks).cast("bigint"))
               .where(F.col("rank") <= k))
    return top.select(hour_start(F.col("at") + 1).alias("as_of"), "rank", "word", "score")


# ---------------------------------------------------------------- top words of any span

def hourly_summaries(lines: DataFrame, tracked: int = TRACKED_WORDS) -> DataFrame:
    """hour, n_words, summary: a frequent-items sketch of each hour's words, of bounded size.

    Tasks send sketches, not words.  Summaries of further lines may simply be added: an
    hour may have several.
    """
    words = line_words(lines, keep=("received_at",))
    return (words.groupBy(hour_number().alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_words"), F.call_function("approx_top_k_accumulate", F.col("word"), F.lit(tracked))
                 .alias("summary")))


def top_words_of_spans(summaries: DataFrame, spans: DataFrame, k: int = 10, tracked: int = TRACKED_WORDS) -> DataFrame:
    """period_end, rank, word, est_count, n_words of every span, from stored summaries alone.

    ``spans`` has the first ``hour`` and the ``end`` (the hour after the last) of each, as numbers
    of hours.  ``est_count`` is within 0.05 % of ``n_words``, the exact number of words.  Words
    that are no more frequent than that are left out, so a span can have fewer than ``k``.
    """
    hours = spans.select("end", F.explode(F.sequence("hour", F.col("end") - 1)).alias("hour"))
    merged = (summaries.join(broadcast_if_small(hours), "hour").groupBy("end")
              .agg(F.sum("n_words").alias("n_words"),
                   F.call_function("approx_top_k_combine", F.col("summary"), F.lit(tracked)).alias("summary")))
    # More than k, so that equally frequent words are ranked in their order.
    leading = F.call_function("approx_top_k_estimate", F.col("summary"), F.lit(min(10 * k, tracked)))
    order = F.transform(leading, lambda e: F.struct((-e["count"]).alias("order"), e["item"].alias("word")))
    return (merged.select("end", "n_words", F.posexplode(F.slice(F.array_sort(order), 1, k)).alias("pos", "e"))
            .select(hour_start(F.col("end")).alias("period_end"), (F.col("pos") + 1).cast("bigint").alias("rank"), "e.word",
                    (-F.col("e.order")).alias("est_count"), "n_words"))
