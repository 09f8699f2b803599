"""Delimited text: read every column as text exactly as written, and write it back.

Quoting follows RFC 4180: a NULL is an empty field, an empty string is a
quoted empty field, and quotes inside a quoted field are doubled. Surrounding
spaces are kept both ways. Files are split over tasks unless a field spans
lines; then each file is read whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMON = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
           "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


# Spark turns a field into NULL when it equals the NULL text, which is the empty
# string; quoted empty fields are therefore read as this marker and mapped back.
_EMPTY_MARKER = "\u0001etlkit-empty-field\u0001"


def has_fields_over_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field holds a line break: only then does a line have an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).filter(quotes % 2 == 1).isEmpty()


def csv_scan(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
             multi_line: bool | None = None) -> DataFrame:
    """Read delimited files with every column as string, named by the header row.

    An unquoted empty field is NULL; a quoted empty field is the empty string. ``multi_line`` says
    whether fields may span lines; without it the files are searched for such fields first.
    """
    if multi_line is None:
        multi_line = has_fields_over_lines(spark, path)
    raw = spark.read.options(**_COMMON).csv(
        path, sep=sep, header=header, inferSchema=False, multiLine=multi_line,
        emptyValue=_EMPTY_MARKER, mode="FAILFAST")
    return raw.select(*[F.when(F.col(f"`{c}`") == F.lit(_EMPTY_MARKER), F.lit(""))
                        .otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns])


def csv_write(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> None:
    """Write text columns so that :func:`csv_scan` reads back the same values."""
    (df.write.mode("overwrite").options(**_COMMON)
     .option("nullValue", None).option("emptyValue", '""').option("quoteAll", "false")
     .csv(path, sep=sep, header=header))
