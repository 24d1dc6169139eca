"""CSV results files that read back exactly.

Options chosen so every value survives a round trip: a header row; quotes
doubled inside quoted fields (RFC 4180); no trimming of leading or trailing
spaces on write or read; multi-line records; null written as an empty
unquoted field and the empty string as ``""``.  Readers always pass an
explicit schema, so ids like ``007`` stay strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NULL_MARKER = "\u0000\u0001null\u0001\u0000"
# A file with multi-line records is read by one task, so files hold at most this many rows.
ROWS_PER_FILE = 100_000
_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False,
              compression: str = "none") -> str:
    """Write ``df`` as a CSV folder with a header row.

    ``mode`` follows Spark's save modes; the default refuses to touch an
    existing folder.  ``single_file`` writes one part file (for small
    reports only: it funnels the rows through one task).  ``compression``
    (such as ``gzip``) is for large files; ``read_csv`` reads them as they are.
    """
    out = df.coalesce(1) if single_file else df
    w = out.write.mode(mode).option("maxRecordsPerFile", 0 if single_file else ROWS_PER_FILE)
    for k, v in _COMMON.items():
        w = w.option(k, v)
    w.option("nullValue", "").option("emptyValue", '""').option("compression", compression).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read a CSV folder written by ``write_csv`` (or any RFC 4180 file with a header) with ``schema``."""
    r = spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST").option("sep", sep)
    for k, v in _COMMON.items():
        r = r.option(k, v)
    # The parser hands back its null marker for an unquoted empty field and
    # the empty string for a quoted one; a marker no real value can equal
    # keeps the two apart.
    df = r.option("nullValue", _NULL_MARKER).option("emptyValue", "").csv(path)
    return df.select([F.col(f.name) for f in schema])
