"""Reports over raw JSON text lines: corrupt lines and keys outside the schema.

Each line is tokenised by JVM JSON expressions (``from_json`` and
``json_object_keys``), so the reports run inside whole-stage code and the
per-file totals are ordinary aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventcurate.schemas import EVENT_FIELDS, EVENT_SCHEMA
from eventcurate.sources.events import is_json_object

# The event schema plus a column that receives the text of a record that did not convert.
_CHECKED_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("_corrupt", T.StringType(), True)])


def classify_lines(lines: DataFrame) -> DataFrame:
    """Per line: blank, object (a JSON object) and bad_user_id flags.

    A line is an object when it is one JSON object and nothing else.  Every
    event field but ``user_id`` is text and accepts any JSON
    value, so for an object line the corrupt-record column is set exactly
    when ``user_id`` holds something other than an integer or null.
    """
    parsed = F.from_json(
        F.col("line"), _CHECKED_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
    )
    flags = lines.select(
        "raw_file",
        "line_no",
        (F.length("line") == 0).alias("blank"),
        is_json_object("line").alias("object"),
        parsed["_corrupt"].isNotNull().alias("_unconverted"),
    )
    return flags.withColumn("bad_user_id", F.col("object") & F.col("_unconverted")).drop("_unconverted")


def corrupt_line_report(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank, malformed, bad_user_id, first malformed line, parsed lines."""
    flags = classify_lines(lines)
    malformed = ~F.col("blank") & ~F.col("object")
    out = flags.groupBy("raw_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("blank").alias("blank"),
        F.count_if(malformed).alias("malformed"),
        F.count_if("bad_user_id").alias("bad_user_id"),
        F.min(F.when(malformed, F.col("line_no"))).alias("first_bad_line"),
    )
    return out.withColumn("parsed", F.col("lines") - F.col("blank"))


def unknown_fields(lines: DataFrame) -> DataFrame:
    """Per (file, key): object lines holding a top-level key outside the ten fields."""
    keys = lines.where(is_json_object("line")).select("raw_file", "line_no", F.explode(F.array_distinct(F.json_object_keys("line"))).alias("field"))
    extra = keys.where(~F.col("field").isin(EVENT_FIELDS))
    return extra.groupBy("raw_file", "field").agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line")
    )
