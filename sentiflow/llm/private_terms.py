"""Personal data in texts, and the terms that give it away.

Four kinds of data are found by pattern: e-mail addresses, IP addresses, card numbers
and phone numbers.  Other words may disclose them too: if a term hardly ever occurs
without one address near it, then whoever reads the term knows the address.  Counted
over the whole corpus, the pointwise mutual information of term and entity, as a share
of the entity's own information content, says how much is disclosed (1: everything).
Terms beyond a threshold are removed like the data itself, wherever they stand.

All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.session import broadcast_if_small, materialize

KINDS = ("email", "ip", "card", "phone", "term")
# Share of an entity's information above which a term discloses it, and the number of
# different texts in which the two must occur together.
MAX_DISCLOSURE = 0.95
MIN_SUPPORT = 3
# Terms are words of at least four letters, up to so many characters away from the entity.
NEAR_CHARS = 40

# A search may begin where a run of address characters begins or where the last match
# ended: no other place can give a leftmost match, and trying them all is slow in long runs.
_EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@"
          r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# Shorter runs of digits are no cards; matching them would make texts full of numbers slow.
_CARD = r"[0-9](?:[ -]?+[0-9]){11,}+"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_TERM = r"(?<![\p{L}\p{N}])\p{L}{4,}+(?![\p{L}\p{N}@])"
_CHUNK = 256
_SPAN = "array<struct<start:bigint,kind:int,end:bigint,value:string>>"


def _matches(text: Column, pattern: Column | str, kind: str) -> Column:
    """Start, kind, end and value of every leftmost non-overlapping match, in code points.

    Matches are placed one after another in chunks, for an array that grows is copied each time.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, F.lit(pattern), -1), 1, F.size(found))
    pairs = F.zip_with(gaps, found, lambda g, m: F.struct(
        F.length(g).cast("long").alias("gap"), F.length(m).cast("long").alias("size"), m.alias("value")))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                        (start + pair["size"]).alias("end"), pair["value"].alias("value"))
        return F.struct(F.concat(state["spans"], F.array(span)).alias("spans"), span["end"].alias("at"))

    def in_chunks(pairs: Column) -> Column:
        def chunk(first: Column) -> Column:
            before = F.aggregate(F.slice(pairs, 1, first), F.lit(0).cast("long"), lambda n, p: n + p["gap"] + p["size"])
            start = F.struct(F.array().cast(_SPAN).alias("spans"), before.alias("at"))
            return F.aggregate(F.slice(pairs, first + 1, _CHUNK), start, add)["spans"]
        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(pairs) - 1, F.lit(_CHUNK)), chunk))

    # The array of one element lets the matches be looked for once.
    return F.when(F.size(found) > 0, F.get(F.transform(F.array(pairs), in_chunks), F.lit(0))).otherwise(F.array().cast(_SPAN))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def find_personal_data(text: Column) -> Column:
    """Spans of all four kinds in a text, by start and then kind; a null text has none.

    Matches that are no valid address, card (12 to 19 digits, Luhn) or phone number
    (9 to 15 digits) are dropped, and the search goes on behind them.
    """
    text = F.coalesce(text, F.lit(""))
    email = F.when(F.contains(text, F.lit("@")), _matches(text, _EMAIL, "email")).otherwise(F.array().cast(_SPAN))
    ip = F.filter(_matches(text, _IP, "ip"), lambda s: s["value"].rlike(rf"^(?:{_BYTE}\.){{3}}{_BYTE}$"))
    card = F.filter(_matches(text, _CARD, "card"), lambda s: F.length(_digits(s["value"])).between(12, 19)
                    & F.call_function("luhn_check", _digits(s["value"])))
    phone = F.when(F.contains(text, F.lit("+")), F.filter(
        _matches(text, _PHONE, "phone"),
        lambda s: F.length(_digits(s["value"])).between(9, 15))).otherwise(F.array().cast(_SPAN))
    return F.array_sort(F.concat(email, ip, card, phone))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _without_addresses(text: Column) -> Column:
    """The text without its e-mail addresses, whose parts are no words of their own."""
    return F.regexp_replace(text, _EMAIL, " ")


def _terms_near(text: Column, span: Column) -> Column:
    """The terms close to an entity, on each side, that are not part of an address."""
    begin = F.greatest(span["start"] - NEAR_CHARS, F.lit(0))
    before = F.substring(text, begin + 1, span["start"] - begin)
    after = F.substring(text, span["end"] + 1, F.lit(NEAR_CHARS))
    # What the window cuts in two is no term.
    whole = F.when(begin > 0, F.regexp_replace(before, r"^\S++", "")).otherwise(before)
    closed = F.when(F.length(after) == NEAR_CHARS, F.regexp_replace(after, r"(?<!\S)\S++$", "")).otherwise(after)
    return F.regexp_extract_all(_without_addresses(F.concat_ws(" @ ", whole, closed)), F.lit(_TERM), F.lit(0))


def revealing_terms(contexts: DataFrame, texts: DataFrame, max_disclosure: float = MAX_DISCLOSURE,
                    min_support: int = MIN_SUPPORT) -> DataFrame:
    """Pairs of ``term`` and ``entity`` in which the term discloses the entity, with ``disclosure``.

    ``contexts`` has a row for each ``term`` near an ``entity`` and the ``text_hash`` of
    its text, and only those texts count for the entity; ``texts`` has the ``text_hash`` and ``text`` of all the corpus.  Copies of a
    text count once, and parts of e-mail addresses are no terms.
    Near entities a term is at most as frequent as in the whole corpus, so pairs that
    already fail there are dropped before the corpus is searched for the others' terms.
    """
    together = contexts.groupBy("term", "entity").agg(F.count_distinct("text_hash").alias("both"))
    near = contexts.groupBy("term").agg(F.count_distinct("text_hash").alias("near"))
    entities = contexts.groupBy("entity").agg(F.count_distinct("text_hash").alias("own"))
    total = texts.agg(F.approx_count_distinct("text_hash", 0.01)).first()[0] or 1

    def disclosure(term_texts: str) -> Column:
        information = -F.log2(F.least(F.col("own") / F.lit(float(total)), F.lit(0.5)))
        return F.greatest(1 + F.log2(F.col("both") / F.col(term_texts)) / information, F.lit(0.0))

    suspects = materialize(together.where(F.col("both") >= min_support).join(near, "term").join(entities, "entity")
                           .where(disclosure("near") >= max_disclosure))
    wanted = broadcast_if_small(suspects.select("term").distinct())
    words = texts.select("text_hash", F.explode(F.regexp_extract_all(
        F.lower(_without_addresses(F.col("text"))), F.lit(_TERM), F.lit(0))).alias("term"))
    spread = words.join(wanted, "term", "left_semi").groupBy("term").agg(F.count_distinct("text_hash").alias("everywhere"))
    return (suspects.join(spread, "term").withColumn("disclosure", disclosure("everywhere"))
            .where(F.col("disclosure") >= max_disclosure).select("term", "entity", "disclosure"))


def _terms_among(text: Column, words: Column, base: Column) -> Column:
    """Spans of every occurrence of ``words`` as terms of the text, except inside the spans of ``base``."""
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{N}@])"))
    return F.filter(_matches(text, pattern, "term"), lambda t: ~F.exists(
        base, lambda e: (e["start"] <= t["start"]) & (t["end"] <= e["end"])))


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  max_disclosure: float = MAX_DISCLOSURE, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Everything personal in every text: the id column, ``base`` and ``spans``.

    ``base`` has the data found by pattern, ``spans`` also the terms that disclose such
    data; both are sorted arrays of ``start``, ``kind`` (position in ``KINDS``), ``end``
    and ``value``.  A term is found by the company it keeps near the data, but marked
    wherever it stands, also in texts without the data: there it is what gives them away.
    A null text counts as empty, repeated rows repeat their result, an empty table gives
    no rows, and other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    found = texts.withColumn("base", find_personal_data(F.col("text")))
    near = F.when(F.size("base") > 0, F.flatten(F.transform("base", lambda e: F.transform(
        _terms_near(F.col("text"), e), lambda t: F.struct(
            F.lower(t).alias("term"), F.lower(e["value"]).alias("entity"))))))
    # The outer form, for the other one would search every text a second time to filter it.
    contexts = materialize(found.select("text_hash", F.explode_outer(near).alias("n")).where(F.col("n").isNotNull())
                           .select("text_hash", "n.*"))
    revealing = broadcast_if_small(revealing_terms(contexts, texts.select("text_hash", "text"), max_disclosure, min_support)
                                   .select("term").distinct())
    words = texts.select("text_hash", F.explode_outer(F.array_distinct(
        F.regexp_extract_all("text", F.lit(_TERM), F.lit(0)))).alias("word"))
    marked = broadcast_if_small(words.join(revealing, F.lower("word") == F.col("term"), "left_semi")
                                .groupBy("text_hash").agg(F.collect_set("word").alias("words")))
    terms = _terms_among(F.col("text"), F.col("words"), F.col("base"))
    return (found.join(marked, "text_hash", "left")
            .select(F.col("id").alias(id_column), "base",
                    F.when(F.col("words").isNull(), F.col("base"))
                    .otherwise(F.array_sort(F.concat("base", terms))).alias("spans")))


def sanitise(text: Column, spans: Column) -> Column:
    """The text with data generalised to its kind, as in ``[email]``, and revealing terms removed.

    ``spans`` must be sorted; one that begins inside the one before it is cut there.
    """
    text = F.coalesce(text, F.lit(""))
    labels = F.array(*[F.lit("" if k == "term" else f"[{k}]") for k in KINDS])
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
    read = F.aggregate(spans, start, lambda state, s: F.struct(
        F.concat(state["done"], F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0))),
                 F.when(s["end"] > state["at"], F.get(labels, s["kind"])).otherwise("")).alias("done"),
        F.greatest(state["at"], s["end"]).alias("at")))
    return F.concat(read["done"], F.substring(text, read["at"] + 1, F.length(text)))
