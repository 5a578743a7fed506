"""Readers for raw events: JSON-lines files, tables of text lines, Parquet tables.

Every reader applies the fixed ten-field schema, so a malformed line gives
an all-null row (counted as input) and a mistyped field gives null while the
other fields of the line stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcurate.schemas import EVENT_FIELDS, EVENT_SCHEMA


def read_events(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read JSON-lines event files with the fixed schema, one row for each line as in :func:`parse_lines`.

    Lines of white space alone are skipped; ``raw_file`` is the name of the file
    each row came from, taken from the file metadata column.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.text(paths).select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("raw_file"))
    return parse_lines(lines.where(F.trim("line") != ""), carry=["raw_file"]).select(*EVENT_FIELDS, "raw_file")


# JSON as the standard has it: no single quotes, no NaN.
_STRICT = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}


def is_json_object(line: str | Column) -> Column:
    """True if a text is one JSON object and nothing else but white space around it.

    JSON functions stop reading after the first value.  So the text is read
    inside a list, where it must be the only element, and inside an object:
    whatever follows the value breaks one of the two.
    """
    c = F.col(line) if isinstance(line, str) else line
    in_list = F.json_array_length(F.concat(F.lit("["), c, F.lit("]")))
    in_object = F.from_json(F.concat(F.lit('{"value":'), c, F.lit("}")), "value string, _corrupt string", _STRICT)
    found = c.rlike(r"^[ \t\r\n]*\{") & (in_list == 1) & in_object["_corrupt"].isNull()
    return F.coalesce(found, F.lit(False))


def event_struct(line: str | Column) -> Column:
    """Parse one JSON text into the ten event fields (a struct, null if the text is not one object)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(is_json_object(c), F.from_json(c, EVENT_SCHEMA, {"mode": "PERMISSIVE"}))


def parse_lines(lines: DataFrame, line: str = "line", carry: Sequence[str] = ("raw_file", "line_no")) -> DataFrame:
    """Parse a table of JSON text lines as the file reader would, line by line.

    Empty lines (length 0) are skipped; any other line that is not a JSON
    object gives a row whose ten fields are null.  ``carry`` columns pass
    through.  The parse is a JVM expression, so it stays in whole-stage code.
    """
    parsed = lines.where(F.length(line) > 0).select(*carry, event_struct(line).alias("_e"))
    return parsed.select(*carry, *[F.col(f"_e.{f}").alias(f) for f in EVENT_FIELDS])
