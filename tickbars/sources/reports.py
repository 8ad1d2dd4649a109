"""The daily report as CSV: one header line, comma separated, RFC 4180 quoting.

Fields holding a comma, quote or line break are quoted with doubled quotes;
null is an empty field; dates are ``YYYY-MM-DD``; doubles are written with
enough digits to read back equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickbars.schemas import REPORT

_CSV = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report(report: DataFrame, path: str, mode: str = "errorifexists", schema: StructType = REPORT) -> None:
    """Write report rows as CSV files (one header line each) into the folder ``path``."""
    report.select(*schema.names).write.mode(mode).options(**_CSV).csv(path)


def print_report(report: DataFrame, movers: int = 3) -> None:
    """Print the newest days of a report, the ``movers`` largest moves of each."""
    report.where(F.col("rank") <= movers).orderBy(F.desc("day"), "rank").show(truncate=False)


def read_report(spark: SparkSession, path: str, schema: StructType = REPORT) -> DataFrame:
    """Read report CSV files back with the report's column types."""
    # The writer leaves null unquoted and empty text as "" ; on read only an
    # unquoted empty field should be null, so the null marker is a character
    # report text never holds.
    return (
        spark.read.schema(schema)
        .options(**_CSV)
        .option("nullValue", "\u0000")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
