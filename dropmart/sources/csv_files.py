"""CSV exports for dashboard tools, written to round-trip losslessly.

The dialect is RFC 4180 with a header: quotes are doubled, and values may contain commas, newlines
and leading or trailing spaces. A null is an empty field, and an empty string is a pair of quotes.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable, so this limit bounds the size of each read task.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV part files to ``folder``, which must not already exist."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a CSV export with ``schema``, failing on a mismatched header or malformed value."""
    # Spark parses any value equal to ``nullValue`` as null, even if quoted. With a sentinel
    # that appears in no file, only unquoted empty fields become null.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, nullValue=null_sentinel)
    return reader.csv(folder, multiLine=True, enforceSchema=False, mode="FAILFAST")
