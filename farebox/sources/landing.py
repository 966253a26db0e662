"""Raw lines of landed CSV files: decoding and field splitting.

A landed file is held as one row per line (file name, 1-based line
number, the line's bytes).  Everything here is a column expression, so a
file of any size is processed by as many tasks as its lines span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import parse_timestamp

BOM = "\ufeff"
REPLACEMENT = "\ufffd"

# Header of the landed for-hire files, in file order.
FHV_LANDING_FIELDS = ["dispatching_base_num", "pickup_datetime", "dropoff_datetime",
                      "pulocationid", "dolocationid", "sr_flag", "affiliated_base_number"]


def raw_text(line) -> Column:
    """The line's bytes as a string, invalid sequences kept as they are."""
    return (F.col(line) if isinstance(line, str) else line).cast("string")


def is_valid_utf8(line) -> Column:
    return F.is_valid_utf8(raw_text(line))


def decoded_text(line) -> Column:
    """The line decoded as UTF-8 with invalid bytes dropped and a leading
    byte-order mark removed."""
    s = raw_text(line)
    clean = F.when(F.is_valid_utf8(s), s).otherwise(
        F.regexp_replace(F.make_valid_utf8(s), REPLACEMENT, ""))
    return F.regexp_replace(clean, "^" + BOM, "")


def is_blank(text: Column) -> Column:
    return F.length(F.trim(text)) == 0


def field_count(text: Column) -> Column:
    """Fields of a CSV line, splitting on commas outside double quotes."""
    unquoted = F.regexp_replace(text, '"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def with_layout(lines: DataFrame) -> DataFrame:
    """Adds text, blank, fields and width (the field count of the file's
    header, line 1) to every line."""
    t = lines.withColumn("text", raw_text("line"))
    t = t.withColumn("blank", is_blank(F.col("text"))).withColumn("fields", field_count(F.col("text")))
    headers = t.filter(F.col("line_no") == 1).select(
        F.col("file_name").alias("_f"), F.col("fields").alias("width"))
    return t.join(headers, F.col("file_name") == F.col("_f"), "left").drop("_f")


def parse_fields(text: Column, names: list[str]) -> Column:
    """A struct of the line's fields as text, quotes removed (RFC 4180)."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return F.from_csv(text, schema.simpleString(), {"escape": '"', "mode": "PERMISSIVE"})


def nullify_empty(c: Column) -> Column:
    return F.when(c != "", c)


def fhv_rows(fields: Column) -> list[Column]:
    """Typed for-hire columns from a parsed field struct."""
    out = []
    for n in FHV_LANDING_FIELDS:
        v = nullify_empty(fields[n])
        if n.endswith("datetime"):
            v = parse_timestamp(v)
        out.append(v.alias(n))
    return out


def read_lines(spark, paths) -> DataFrame:
    """Raw text files as landed lines: file_name, 1-based line_no and the
    line's bytes without its line break (invalid bytes kept; a leading
    byte-order mark is dropped by the reader).

    Lines are numbered inside each input split, then shifted by the line
    counts of the file's earlier splits (one row per split), so a large
    file is numbered by many tasks and no task holds a whole file.
    """
    raw = (spark.read.option("lineSep", "\n").text(paths)
           .select(F.col("value").cast("binary").alias("line"),
                   F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_seq")))
    raw = raw.withColumn("line", F.when(F.endswith(F.hex("line"), F.lit("0D")),
                                        F.expr("substring(line, 1, length(line) - 1)"))
                         .otherwise(F.col("line")))
    in_block = Window.partitionBy("file_name", "_block").orderBy("_seq")
    numbered = raw.withColumn("_i", F.row_number().over(in_block))
    blocks = numbered.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy("file_name").orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return (numbered.join(offsets, ["file_name", "_block"])
                    .select("file_name", (F.col("_before") + F.col("_i")).cast("bigint").alias("line_no"),
                            "line"))
