"""The labelled training CSV: a header line per file and a fixed positional schema.

Two entry points read the same format.  ``read_labelled_csv`` reads CSV files
with Spark's CSV reader.  ``parse_labelled_csv_lines`` parses files already
landed as a table of physical lines (file_name, line_no, line), keeping each
row's position, with the same parser (``from_csv``) and the same options, so a
line gives the same fields either way.  Columns bind by position: the header's
names are never used, and the schema is never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The training file's columns, by position.
LABELLED_CSV_SCHEMA = "id INT, label DOUBLE, original_text STRING"

# Parse permissively: a field that does not convert becomes null on its own.
CSV_OPTIONS = {"mode": "PERMISSIVE"}


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header line each: file_name, id, label, original_text."""
    df = (spark.read.schema(LABELLED_CSV_SCHEMA).options(**CSV_OPTIONS)
          .option("header", True).csv(path))
    return df.select(F.col("_metadata.file_name").alias("file_name"), "id", "label", "original_text")


def is_blank(line) -> F.Column:
    """True for lines that are empty or hold only control and space characters."""
    return F.regexp_replace(line, r"[\x00-\x20]", "") == ""


def parse_labelled_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse a table of CSV lines: file_name, line_no, id, label, original_text.

    Line 1 of every file is its header and is skipped whatever it says; blank
    lines give no row.  Every other line gives one row, parsed on its own
    (no field spans lines), so the work is a narrow map with no shuffle.
    """
    data = lines.where((F.col("line_no") != 1) & ~is_blank(F.col("line")))
    fields = F.from_csv(F.col("line"), LABELLED_CSV_SCHEMA, CSV_OPTIONS)
    return (data.select("file_name", "line_no", fields.alias("f"))
            .select("file_name", "line_no", "f.id", "f.label", "f.original_text"))
