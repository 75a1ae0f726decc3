"""Raw CSV uploads stored as one row per physical line, parsed into typed cells.

An upload is a file whose lines are rows of a table ``(upload_id, line_no, raw)``.
Parsing needs per-upload facts: the encoding, the header and whether all lines have its
number of fields. One aggregate finds them, partly before its shuffle, and they are joined
back to the lines, so even an upload with most of all lines spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Field texts read as missing values (pandas' default null tokens).
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>", "#N/A",
               "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BOM = "﻿"


def split_fields(line: Column) -> Column:
    """The fields of a line: split at the commas that follow an even number of double quotes.

    A line holds no newline, so newlines mark the separating commas; the time taken is in
    proportion to the line's length.
    """
    pieces = F.transform(F.split(line, '"', -1), lambda p, i: F.when(i % 2 == 0, F.translate(p, ",", "\n")).otherwise(p))
    return F.split(F.array_join(pieces, '"'), "\n", -1)


def unquoted(field: Column) -> Column:
    """The text of a field: enclosing quotes go, a doubled quote is one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(quoted, F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')) \
        .otherwise(field)


def field_value(field: Column) -> Column:
    """The text of a field, with null for the null tokens."""
    text = unquoted(field)
    return F.when(~text.isin(*NULL_TOKENS), text)


def line_text(raw: Column, utf8: Column) -> Column:
    """A decoded line without its trailing carriage return."""
    return F.regexp_replace(F.when(utf8, F.decode(raw, "UTF-8")).otherwise(F.decode(raw, "ISO-8859-1")), "\r$", "")


def file_facts(lines: DataFrame, key: str, is_header: Column, raw: str = "raw") -> DataFrame:
    """Per file: whether it is valid UTF-8, its raw header, and the fewest and most fields of a line.

    Quotes and commas are the same bytes in both encodings, so fields are counted before it is known.
    """
    n_fields = F.size(split_fields(F.regexp_replace(F.decode(raw, "ISO-8859-1"), "\r$", "")))
    return lines.groupBy(key).agg(
        F.bool_and(F.is_valid_utf8(F.col(raw).cast("string"))).alias("utf8"),
        F.max(F.when(is_header, F.col(raw))).alias("raw_header"),
        F.min(n_fields).alias("min_fields"), F.max(n_fields).alias("max_fields"))


def parse_lines(raw_lines: DataFrame) -> DataFrame:
    """Decode, split and null every line; flag malformed uploads.

    Output: upload_id, line_no, encoding, header (array), fields (array), n_fields,
    malformed (any line's field count differs from the header's), plus the
    file name and upload time.
    """
    first = line_text(F.col("raw_header"), F.col("utf8"))
    header = F.transform(split_fields(F.when(F.col("utf8"), F.regexp_replace(first, "^" + BOM, "")).otherwise(first)), unquoted)
    facts = file_facts(raw_lines, "upload_id", F.col("line_no") == 1).select(
        "upload_id", "utf8", header.alias("header"), "min_fields", "max_fields")
    lines = raw_lines.join(facts, "upload_id").withColumn("_parts", split_fields(line_text(F.col("raw"), F.col("utf8"))))
    return lines.select(
        "upload_id", "line_no", *[c for c in ("file_name", "uploaded_at") if c in raw_lines.columns],
        F.when(F.col("utf8"), "utf-8").otherwise("latin-1").alias("encoding"), "header",
        F.when(F.col("line_no") == 1, F.col("header")).otherwise(F.transform("_parts", field_value)).alias("fields"),
        F.size("_parts").alias("n_fields"),
        ((F.col("min_fields") != F.size("header")) | (F.col("max_fields") != F.size("header"))).alias("malformed"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Malformed uploads with the reason they were set aside."""
    return parsed.where("malformed").groupBy("upload_id").agg(
        F.first(F.size("header")).alias("header_fields"),
        F.min("n_fields").alias("min_fields"), F.max("n_fields").alias("max_fields"),
    ).select("upload_id", F.format_string("field count differs from the header's %d fields on some line",
                                          F.col("header_fields")).alias("reason"))


def data_cells(parsed: DataFrame) -> DataFrame:
    """One row per data line and header column of every well-formed upload."""
    data = parsed.where(~F.col("malformed") & (F.col("line_no") > 1)).select(
        "upload_id", "line_no", "encoding", F.posexplode(F.arrays_zip("header", "fields")).alias("pos", "cell"))
    return data.select("upload_id", "line_no", "encoding", (F.col("pos") + 1).alias("column_position"),
                       F.col("cell.header").alias("column_name"), F.col("cell.fields").alias("value"))


def column_type(value: Column) -> Column:
    """An aggregate: the narrowest type that holds every ``value``.

    long if every non-null value is a 64-bit integer, else double if every one is a number, else
    boolean if every one is true/false in any case, else string; without values it is double.
    """
    def every(c: Column) -> Column:
        return F.coalesce(F.bool_and(F.when(value.isNotNull(), c)), F.lit(True))

    is_long = value.rlike(INTEGER_PATTERN) & value.try_cast("long").isNotNull()
    is_number = value.rlike(NUMBER_PATTERN) & value.try_cast("double").isNotNull()
    return (F.when(every(is_long) & (F.count(value) > 0), "long")
            .when(every(is_number), "double")
            .when(every(F.lower(value).isin("true", "false")), "boolean")
            .otherwise("string"))


def cells(parsed: DataFrame) -> DataFrame:
    """The data cells of every well-formed upload, with the inferred ``column_type`` of their column."""
    data = data_cells(parsed)
    return data.join(column_types(data), ["upload_id", "column_position"])


def column_types(data: DataFrame) -> DataFrame:
    return data.groupBy("upload_id", "column_position").agg(column_type(F.col("value")).alias("column_type"))


def upload_columns(parsed: DataFrame) -> DataFrame:
    """One row per well-formed upload and header column, from the header line alone."""
    return parsed.where(~F.col("malformed") & (F.col("line_no") == 1)).select(
        "upload_id", F.posexplode("header").alias("pos", "column_name")
    ).select("upload_id", (F.col("pos") + 1).alias("column_position"), "column_name")


def schemas(parsed: DataFrame) -> DataFrame:
    """Each well-formed upload's inferred column types, header-only columns typed double."""
    types = column_types(data_cells(parsed))
    return upload_columns(parsed).join(types, ["upload_id", "column_position"], "left").select(
        "upload_id", F.col("column_position").cast("long").alias("column_position"), "column_name",
        F.coalesce("column_type", F.lit("double")).alias("column_type"))


def field(name: str) -> Column:
    """The value of header column ``name`` on each parsed line (null when the header lacks it)."""
    pos = F.array_position(F.col("header"), name)
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def number_field(name: str) -> Column:
    """The value of header column ``name`` as a number; null for text that is none."""
    return F.when(field(name).rlike(NUMBER_PATTERN), field(name).try_cast("double"))
