"""CSV exports for warehouse stages and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# RFC 4180 style: a field holding a comma, a quote or a line break is put in
# double quotes, an inner quote is doubled. NULL is written as an empty field.
EXPORT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def export_csv(
    df: DataFrame,
    path: str,
    header: Sequence[str] | None = None,
    compression: str | None = None,
) -> None:
    """Write ``df`` as CSV files with one header line each, replacing earlier output.

    ``header`` renames the columns in the written header (for example the
    upper-case names a warehouse stage expects). Booleans are written as
    ``true`` / ``false``. Each task writes its own file, so the export is as
    parallel as ``df``.
    """
    out = df
    if header is not None:
        out = df.select([F.col(c).alias(h) for c, h in zip(df.columns, header)])
    writer = out.write.mode("overwrite").options(**EXPORT_OPTIONS)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)
