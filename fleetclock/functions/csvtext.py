"""Splitting CSV text held in a column into records and cells.

Files arrive as whole-text cells of the notification table, so each file
is one row and is split inside its task by a vectorized (Arrow) UDF.

Rules: comma separated; a cell in double quotes may hold commas, line
breaks and doubled quotes (one quote each); LF or CRLF ends a record and a
final line break adds none; a leading byte-order mark is dropped; an empty
unquoted cell is NULL, an empty quoted one is the empty string; outer
spaces and any other characters are kept.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

# Ship this module's code with the UDF, so Python workers need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOM = "\ufeff"

PARSED_TYPE = StructType([
    StructField("records", ArrayType(ArrayType(StringType()))),
    StructField("open_quote", BooleanType()),
])


def split_records(text: str, delimiter: str = ",") -> tuple[list[list[str | None]], bool]:
    """Records of ``text`` and whether it ends inside an open quote."""
    if text.startswith(BOM):
        text = text[1:]
    records: list[list[str | None]] = []
    cells: list[str | None] = []
    buf: list[str] = []
    quoted = False       # the current cell started with a quote
    in_quotes = False    # inside a quoted section right now
    touched = False      # the current record has any character
    i, n = 0, len(text)

    def end_cell() -> None:
        nonlocal buf, quoted
        value = "".join(buf)
        cells.append(value if (value or quoted) else None)
        buf, quoted = [], False

    while i < n:
        ch = text[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    buf.append('"')
                    i += 2
                    continue
                in_quotes = False
            else:
                buf.append(ch)
            i += 1
            continue
        if ch == '"' and not buf and not quoted:
            quoted = in_quotes = touched = True
        elif ch == delimiter:
            touched = True
            end_cell()
        elif ch == "\n" or (ch == "\r" and i + 1 < n and text[i + 1] == "\n"):
            end_cell()
            records.append(cells)
            cells, touched = [], False
            i += 2 if ch == "\r" else 1
            continue
        else:
            touched = True
            buf.append(ch)
        i += 1
    if touched or buf or cells or in_quotes:
        end_cell()
        records.append(cells)
    return records, in_quotes


@F.pandas_udf(PARSED_TYPE)
def _parse(texts: pd.Series) -> pd.DataFrame:
    parsed = [split_records(t) if isinstance(t, str) else (None, None) for t in texts]
    return pd.DataFrame({"records": [p[0] for p in parsed], "open_quote": [p[1] for p in parsed]})


def parse_csv(text: Column | str) -> Column:
    """``struct<records: array<array<string>>, open_quote: boolean>`` of a CSV text column."""
    return _parse(F.col(text) if isinstance(text, str) else text)
