"""CSV in and out, in the format the catalogue and report files use.

Files have a header line, commas, ISO dates and no byte-order mark.  An
empty field is NULL; other text, including leading and trailing spaces, is
kept exactly (Spark's writer would otherwise trim it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header into ``schema``; malformed rows fail the read.

    The header must name the schema's columns in order.  An empty field is
    NULL, a quoted empty text (``""``) is empty text, and quoted text may hold
    line breaks.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("nullValue", "\u0001")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header into the new folder ``path``.

    NULL is written as an empty field and empty text as ``""``; text keeps
    its spaces.  The folder
    must not exist yet, so an export never replaces earlier files.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .csv(path)
    )
