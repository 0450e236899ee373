"""CSV export and typed CSV import for BI tools.

Exports are UTF-8 with a header; quotes inside values are doubled; line breaks
and surrounding spaces are kept. NULL is written as an empty field and the
empty string as ``""``, so the two stay distinct when read back with
``read_csv_typed``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_COMMON = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": _TS,
    "timestampFormat": _TS,
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a CSV folder at ``path``, replacing an earlier export.

    ``single_file`` writes one part, only sensible for outputs of bounded size.
    It repartitions rather than coalesces, so the work that produces ``df``
    keeps its parallelism and only the final write runs in one task.
    """
    out = df.repartition(1) if single_file else df
    (out.write.mode("overwrite").options(**_COMMON)
        .option("nullValue", "").option("emptyValue", '""').option("quoteAll", "false").csv(path))


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export back with an explicit schema (timestamps, integers, decimals).

    An unquoted empty field is NULL. A quoted one is read as a mark, which is then
    turned back into ''; the mark is made anew for each read, so no text of the export can equal it.
    """
    empty = uuid4().hex
    df = (spark.read.schema(schema).options(**_COMMON)
          .option("multiLine", "true").option("mode", "FAILFAST")
          .option("nullValue", "").option("emptyValue", empty).csv(path))
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = F.when(c == empty, F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)
