"""Exporting stored tables as files, and reading the files back.

Delimited text quotes a cell holding the delimiter, a quote or a line
break, doubles quotes inside quotes, keeps outer spaces, and writes
timestamps with microseconds; ``read_export`` uses the same options with
``multiLine`` so such cells come back unchanged.  An empty text cell may
come back as NULL.  JSON is one object per line; Parquet keeps every type.
Text can be compressed; the file names then end in ``.gz`` and readers unpack
it by themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Writer and reader options that make delimited text round-trip.
DELIMITED_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

#: Rows of one exported file.  Text with line breaks inside cells is read back one whole file at a
#: time, so a file must not grow with the table.
ROWS_PER_FILE = 250_000

#: Compression of exported reports.  Every row repeats the names of its machine, so plain text takes
#: about fifteen times the space; and as a file is read as a whole anyway, nothing is lost for parallel readers.
REPORT_CODEC = "gzip"

#: JSON options that keep microseconds.
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def export(df: DataFrame, path: str, fmt: str = "csv", delimiter: str = ",", header: bool = True, codec: str = "none") -> None:
    """Write ``df`` to ``path`` as ``csv`` (any one-character delimiter), ``json`` or ``parquet``.

    The export is a folder of part files written in parallel, each of at most ``ROWS_PER_FILE`` rows.
    ``codec`` compresses text files.
    """
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE)
    if fmt == "csv":
        writer.options(**DELIMITED_OPTIONS).option("sep", delimiter).option("header", str(header).lower()).csv(path, compression=codec)
    elif fmt == "json":
        writer.options(**JSON_OPTIONS).json(path, compression=codec)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported export format {fmt!r}")


def read_export(spark: SparkSession, path: str, schema: StructType, fmt: str = "csv", delimiter: str = ",",
                header: bool = True) -> DataFrame:
    """Read an export back under the schema of the table it came from."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return (reader.options(**DELIMITED_OPTIONS).option("sep", delimiter).option("header", str(header).lower())
                .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
    if fmt == "json":
        return reader.options(**JSON_OPTIONS).option("mode", "FAILFAST").json(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported export format {fmt!r}")
