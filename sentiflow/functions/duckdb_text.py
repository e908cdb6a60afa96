"""DuckDB spellings of the text functions, used to write reference SQL for the jobs.

Each function takes a SQL expression and returns a SQL expression that
computes, in DuckDB, what the Spark expression of the same name in
``functions.text`` computes.  DuckDB lower-cases the Turkish dotted capital I
and a word-final capital sigma differently from the JVM, so ``java_lower``
spells those two rules out.
"""

from __future__ import annotations

from sentiflow.functions.stopwords import ENGLISH_STOP_WORDS

_WHITE = r"[ \t\n\x0B\f\r]"


def java_lower(x: str) -> str:
    """Lower-case as the JVM does: İ becomes i + U+0307, a final capital sigma becomes ς."""
    dotted = f"replace({x}, 'İ', 'i' || chr(775))"
    final_sigma = f"regexp_replace({dotted}, '(\\pL)Σ([^\\pL]|$)', '\\1ς\\2', 'g')"
    return f"lower({final_sigma})"


def tokens(x: str) -> str:
    """The classifiers' tokens: lower-case, cut at each white-space character."""
    low = java_lower(x)
    body = f"regexp_replace({low}, '{_WHITE}+$', '')"
    return (f"(CASE WHEN {body} = '' AND {low} <> '' THEN []::VARCHAR[] "
            f"ELSE regexp_split_to_array({body}, '{_WHITE}') END)")


def words(x: str) -> str:
    """The running word count's words: lower-case, cut at the space only."""
    low = java_lower(x)
    body = f"rtrim({low}, ' ')"
    return f"(CASE WHEN {body} = '' AND {low} <> '' THEN []::VARCHAR[] ELSE string_split({body}, ' ') END)"


def trim_spaces(x: str) -> str:
    return f"trim({x}, ' ')"


def without_stop_words(list_expr: str) -> str:
    quoted = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)
    return f"list_filter({list_expr}, lambda w: NOT list_contains([{quoted}], lower(w)))"


def bigrams(list_expr: str) -> str:
    return (f"list_transform(range(1, len({list_expr})), "
            f"lambda i: {list_expr}[i] || ' ' || {list_expr}[i + 1])")


def split_bucket(x: str, seed: int = 42) -> str:
    return f"(('0x' || substr(md5('{seed}:' || {x}), 1, 8))::BIGINT % 100)::INTEGER"


def clean_labelled_tweets_sql() -> str:
    return ("SELECT item_id, label, trim(tweet_text, ' ') AS text FROM labelled_tweets "
            "WHERE label IS NOT NULL AND NOT isnan(label) AND tweet_text IS NOT NULL")


def vocabulary_sql(train_below: int, min_df: int, size: int) -> str:
    """term, term_index, doc_freq, total_count of a preset's vocabulary."""
    return f"""
WITH clean AS ({clean_labelled_tweets_sql()}),
docs AS (SELECT row_number() OVER () AS rid, {tokens('text')} AS t FROM clean
         WHERE {split_bucket('text')} < {train_below}),
toks AS (SELECT rid, unnest(t) AS term FROM docs),
stats AS (SELECT term, count(DISTINCT rid) AS doc_freq, count(*) AS total_count
          FROM toks GROUP BY term HAVING count(DISTINCT rid) >= {min_df})
SELECT term, (row_number() OVER (ORDER BY total_count DESC, term) - 1)::INTEGER AS term_index,
       doc_freq, total_count
FROM stats ORDER BY total_count DESC, term LIMIT {size}
"""
