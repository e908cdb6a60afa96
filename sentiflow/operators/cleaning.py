"""Cleaning of training rows: trim, drop incomplete rows, quarantine rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.text import trim_spaces

BAD_LABEL = "bad_label"
NO_TEXT = "no_text"
LABEL_OUT_OF_RANGE = "label_out_of_range"


def usable_label(label: Column | str = "label") -> Column:
    c = F.col(label) if isinstance(label, str) else label
    return c.isNotNull() & ~F.isnan(c)


def binary_label(label: Column | str = "label") -> Column:
    c = F.col(label) if isinstance(label, str) else label
    return c.isin(0.0, 1.0)


def clean_rows(df: DataFrame, text_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trim the text and drop rows with a null or NaN label or a null text.

    The text loses only its outer U+0020 spaces; an empty text stays.  Columns
    in ``keep`` are carried through unchanged, nulls included.
    """
    ok = usable_label("label") & F.col(text_col).isNotNull()
    return df.where(ok).select(*keep, "label", trim_spaces(text_col).alias("text"))


def clean_labelled_tweets(tweets: DataFrame) -> DataFrame:
    """Typed training rows to item_id, label, text; repeated rows stay."""
    return clean_rows(tweets, "tweet_text", keep=("item_id",))


def load_training_rows(parsed: DataFrame) -> DataFrame:
    """Parsed CSV rows to file_name, line_no, label, text: the training loader's cleaning."""
    return clean_rows(parsed, "original_text", keep=("file_name", "line_no"))


def reject_reason(label: Column | str = "label", text: Column | str = "original_text") -> Column:
    """Why a parsed row must not be trained on, or null when it is usable (first match wins)."""
    lab = F.col(label) if isinstance(label, str) else label
    txt = F.col(text) if isinstance(text, str) else text
    return (F.when(~usable_label(lab), F.lit(BAD_LABEL))
            .when(txt.isNull(), F.lit(NO_TEXT))
            .when(~binary_label(lab), F.lit(LABEL_OUT_OF_RANGE)))


def training_rejects(parsed_with_line: DataFrame) -> DataFrame:
    """Rejected data lines: file_name, line_no, reason, line."""
    return (parsed_with_line.withColumn("reason", reject_reason())
            .where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", "line"))


def trainable_rows(parsed: DataFrame) -> DataFrame:
    """Parsed rows that pass every check, cleaned: file_name, line_no, label, text."""
    return load_training_rows(parsed.where(reject_reason().isNull()))
