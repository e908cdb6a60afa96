"""The ranked running word counts as of every one-second batch, computed in one batch job.

For every second holding lines, the top ``k`` words by cumulative count
(every line received in that second or before, copies included), ties by word.

Recomputing all counts for every second would cost seconds x words.  Instead:

1. A *floor* per batch, a lower bound of the k-th largest count, comes from a few guide
   words (the overall most frequent): ``k`` of them have at least that count.  It never
   decreases over time, so a word matters only until the floor exceeds the word's total.
   Later occurrences are dropped before anything is shuffled, by floors as of about a
   thousand moments.
2. Per (word, second) increments are aggregated, then a running sum per word
   (a window partitioned by word, ordered by second) gives *events*: the
   word's cumulative count from that batch until its next appearance.  A word's
   window holds at most one row per second, however frequent the word.
3. A word's event can only be in a top ``k`` while its count is at least the
   floor.  Each event is therefore expanded only over the batches between its
   start and the earlier of its word's next event and the first batch whose
   floor exceeds its count.
4. The exact top ``k`` among these candidates, per batch, is the answer: every
   word ranking above a top-``k`` word has a count at least the floor too.

Floors are kept as the first batch above each *level* of counts, a few for every doubling.
That table has some hundred rows however many words and seconds there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.functions.text import split_words
from sentiflow.operators.batches import batch_second
from sentiflow.operators.ranking import top_rows, with_global_rank
from sentiflow.session import broadcast_if_small, materialize


# Levels for each doubling of a count: counts on one level differ by less than 5 %.
_LEVELS = 16
# Parts of the time span after which the floors are known before the increments are aggregated.
_PARTS = 1024
# Words with at least this share of all words get an end of their own; there are at most 16,384.
_FREQUENT = 1 / (1 << 14)


def _level(count: Column | str) -> Column:
    """The level of a count from 1 up; a count on a lower level is smaller."""
    return F.floor(F.log2(count) * _LEVELS)


def _first_batch_above(guides: DataFrame, k: int) -> DataFrame:
    """level, above: for every level the first batch by which ``k`` words have reached a higher one.

    ``guides`` has the cumulative counts of a few words: word, b, cum.  Levels that fewer
    words exceed are left out.
    """
    reached = guides.groupBy("word", _level("cum").alias("reached")).agg(F.min("b").alias("b"))
    before = F.lag("reached", 1, -1).over(Window.partitionBy("word").orderBy("reached"))
    passed = (reached.withColumn("before", before)
              .select("b", F.explode(F.sequence("before", F.col("reached") - 1)).alias("level")))
    return materialize(passed.groupBy("level").agg(F.sort_array(F.collect_list("b")).alias("bs"))
                       .where(F.size("bs") >= k).select("level", F.get("bs", F.lit(k - 1)).alias("above")))


def _while_it_matters(words: DataFrame, index: DataFrame, totals: DataFrame, guide_words: DataFrame,
                      k: int) -> DataFrame:
    """``words`` (batch_time, word) without those of a time when ``k`` words had more than the word ever gets."""
    second = F.unix_seconds("batch_time")
    first, last = index.agg(F.min(second), F.max(second)).first()
    part = F.floor((second - F.lit(first)) / (((last or 0) - (first or 0)) // _PARTS + 1))
    so_far = Window.partitionBy("word").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    guides = (words.join(F.broadcast(guide_words), "word").groupBy("word", part.alias("b"))
              .agg(F.count(F.lit(1)).alias("inc")).select("word", "b", F.sum("inc").over(so_far).alias("cum")))
    above = _first_batch_above(guides, k)

    least = max(1, (totals.agg(F.sum("count")).first()[0] or 0) * _FREQUENT)
    frequent = (totals.where(F.col("count") >= least).withColumn("level", _level("count"))
                .join(F.broadcast(above), "level", "left")
                .select("word", F.coalesce("above", F.lit(_PARTS)).alias("last")))
    others = above.where(F.col("level") == _level(F.lit(least))).agg(F.max("above")).first()[0]
    return (words.join(F.broadcast(frequent), "word", "left")
            .where(part <= F.coalesce("last", F.lit(_PARTS if others is None else others)))
            .select("batch_time", "word"))


def running_top_words(lines: DataFrame, k: int = 10, guides: int = 64) -> DataFrame:
    """batch_time, rank, word, count: the top ``k`` cumulative word counts as of every batch."""
    stamped = lines.select(batch_second().alias("batch_time"), "line")
    index = materialize(with_global_rank(stamped.select("batch_time").distinct(), [F.asc("batch_time")], "b")
                        .withColumn("b", F.col("b") - 1))
    n_batches = index.count()

    words = stamped.where("batch_time IS NOT NULL").select("batch_time", F.explode(split_words("line")).alias("word"))
    totals = materialize(words.groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    guide_words = materialize(top_rows(totals, [F.desc("count"), F.asc("word")], guides).select("word"))

    inc = (_while_it_matters(words, index, totals, guide_words, k)
           .groupBy("word", "batch_time").agg(F.count(F.lit(1)).alias("inc"))
           .join(broadcast_if_small(index), "batch_time"))
    by_word = Window.partitionBy("word").orderBy("b")
    events = materialize(inc.select(
        "word", "b",
        F.sum("inc").over(by_word.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.coalesce(F.lead("b").over(by_word), F.lit(n_batches).cast("long")).alias("until")))

    above = _first_batch_above(events.join(F.broadcast(guide_words), "word"), k)
    live = (events.withColumn("level", _level("cum")).join(F.broadcast(above), "level", "left")
            .withColumn("end", F.least("until", "above")).where(F.col("end") > F.col("b")))
    candidates = live.select("word", "cum", F.explode(F.sequence("b", F.col("end") - 1)).alias("b"))
    by_count = Window.partitionBy("b").orderBy(F.desc("cum"), F.asc("word"))
    top = (candidates.withColumn("rank", F.row_number().over(by_count).cast("bigint"))
           .where(F.col("rank") <= k))
    return (top.join(broadcast_if_small(index), "b")
            .select("batch_time", "rank", "word", F.col("cum").alias("count")))
