"""Raw CSV export lines to a typed table, with quarantine and type inference.

The input is one row per line of an exported file: (file_name, line_no, line).
Line 1 of each file is its header; columns are found by header name ignoring
case, so files may order them differently.  Everything runs as DataFrame
expressions: fields are split by a quote-aware regular expression, each file's
header comes to its lines by broadcast (or, with very many files, by a join on
stretches of a file), and values are typed with ``try_cast`` behind strict number
patterns, so a bad value is found and reported instead of silently becoming null.

Export files in a folder become such a table by :func:`csv_file_lines`, so files and
tables of lines are read by the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.functions.columns import select_where
from churnlab.sources.tables import BROADCAST_BYTES, written_once

# A field after its comma: plain text and quoted parts; a quote that never closes runs to the line's end.
FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
# A quoted part; the quote that follows a closing one belongs to the text.
QUOTED = r'"([^"]*+)(?:"(?=(")?)|\z)'
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TYPES = ("int", "bigint")
#: Where the headers are too large to send to every task, stretches of so many lines are joined with them.
STRETCH_LINES = 1_000_000


def unquote(field: Column) -> Column:
    """A quoted field loses its quotes and "" becomes "; an unquoted empty field is null."""
    return F.when(field != "", F.regexp_replace(field, QUOTED, "$1$2"))


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``text`` (line without a trailing carriage return) and ``fields`` (raw, still quoted)."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("text")), F.lit(FIELD), F.lit(1))
    return lines.withColumn("text", text).withColumn("fields", fields)


def headers(split: DataFrame) -> DataFrame:
    """One row per file: its header text and lower-cased, trimmed column names."""
    return split.where(F.col("line_no") == 1).select(
        "file_name",
        F.col("text").alias("header_text"),
        F.transform("fields", lambda h: F.lower(F.trim(unquote(h)))).alias("header_names"),
        F.transform("fields", lambda h: F.trim(unquote(h))).alias("header_spelling"),
    )


def with_headers(split: DataFrame, broadcast_bytes: int = BROADCAST_BYTES, stretch_lines: int = STRETCH_LINES) -> DataFrame:
    """Each line with its file's header.  No line is shuffled unless the headers are too large to broadcast."""
    found, size = written_once(headers(split))
    if size <= broadcast_bytes:
        return split.join(F.broadcast(found), "file_name", "left")
    stretch = F.floor(F.col("line_no") / stretch_lines).alias("stretch")
    lengths = split.groupBy("file_name").agg(F.max(stretch).alias("last"))
    found = found.join(lengths, "file_name").withColumn("stretch", F.explode(F.sequence(F.lit(0), "last"))).drop("last")
    return split.select("*", stretch).join(found, ["file_name", "stretch"], "left").drop("stretch")


def classify(lines: DataFrame) -> DataFrame:
    """Every line with its header and a ``kind``: header, repeated_header, blank or data."""
    joined = with_headers(split_fields(lines))
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.trim(F.col("text")) == "", F.lit("blank"))
        .when(F.col("text") == F.col("header_text"), F.lit("repeated_header"))
        .otherwise(F.lit("data"))
    )
    return joined.withColumn("kind", kind)


def _bad_number(value: Column, dtype: Column) -> Column:
    """True when a trimmed, non-empty field is not a number of the column's type."""
    filled = value.isNotNull() & (value != "")
    pattern = F.when(dtype == "double", value.rlike(DECIMAL_TEXT) | (value == "NaN")).otherwise(
        value.rlike(INTEGER_TEXT)
    )
    fits = (
        F.when(dtype == "int", value.try_cast("int").isNotNull())
        .when(dtype == "bigint", value.try_cast("bigint").isNotNull())
        .otherwise(value.try_cast("double").isNotNull())
    )
    return filled & ~(pattern & fits)


def parse_customers(lines: DataFrame, columns: tuple[tuple[str, str], ...]) -> DataFrame:
    """Data lines with typed columns, plus ``reason`` (field_count or bad_number) when rejected.

    Fields are unquoted and trimmed once per line with higher-order functions
    over the field array, picked out by header position, and checked in one
    more higher-order expression; this keeps the generated code small however
    many columns the export has.
    """
    numeric = [(name, dtype) for name, dtype in columns if dtype != "string"]
    positions = F.array(*[F.array_position(F.col("header_names"), F.lit(n.lower())).cast("int") for n, _ in numeric])
    data = classify(lines).where(F.col("kind") == "data").select(
        "file_name", "line_no", "line", "header_names",
        (F.size("fields") != F.size("header_names")).alias("_count_bad"),
        F.transform("fields", unquote).alias("_values"),
    )
    data = data.select(
        "*",
        F.transform(positions, lambda p: F.when(p > 0, F.trim(F.try_element_at(F.col("_values"), p)))).alias("_nums"),
    )
    kinds = F.array(*[F.lit(d) for _, d in numeric])
    data = data.select("*", F.exists(F.zip_with("_nums", kinds, _bad_number), lambda b: b).alias("_num_bad"))
    out = [F.col("file_name"), F.col("line_no"), F.col("line")]
    index = {n: i for i, (n, _) in enumerate(numeric)}
    for name, dtype in columns:
        if dtype == "string":
            pos = F.array_position(F.col("header_names"), F.lit(name.lower())).cast("int")
            out.append(F.when(pos > 0, F.try_element_at(F.col("_values"), pos)).alias(name))
        else:
            value = F.get(F.col("_nums"), index[name])
            out.append(F.when(value != "", value).try_cast(dtype).alias(name))
    reason = F.when(F.col("_count_bad"), F.lit("field_count")).when(F.col("_num_bad"), F.lit("bad_number"))
    return data.select(*out, reason.alias("reason"))


def ingest(lines: DataFrame, columns: tuple[tuple[str, str], ...]) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined lines) under a declared schema; no type inference."""
    parsed = parse_customers(lines, columns)
    rows = select_where(parsed, F.col("reason").isNull(), ["file_name", "line_no", *[c for c, _ in columns]])
    quarantine = select_where(parsed, F.col("reason").isNotNull(), ["file_name", "line_no", "line", "reason"])
    return rows, quarantine


def write_ingested(lines: DataFrame, columns: tuple[tuple[str, str], ...], path: str) -> tuple[DataFrame, DataFrame]:
    """The results of :func:`ingest`, read from one table at ``path`` for which each line is parsed once."""
    parsed = parse_customers(lines, columns).withColumn("rejected", F.col("reason").isNotNull())
    # Only rejected lines keep their text.
    parsed.withColumn("line", F.when(F.col("rejected"), F.col("line"))).write.partitionBy("rejected").parquet(path)
    # The schema is given, so a table without lines can be read too.
    written = lines.sparkSession.read.schema(parsed.schema).parquet(path)
    return (
        written.where(~F.col("rejected")).select("file_name", "line_no", *[c for c, _ in columns]),
        written.where(F.col("rejected")).select("file_name", "line_no", "line", "reason"),
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """(position, column_name, data_type) from the text of well-formed data lines.

    A column is int when every non-empty trimmed field is a 32-bit integer, else
    bigint when all fit 64 bits, else double when all are decimal, exponent or
    NaN, else string; with no non-empty field it is string.  Positions and
    spellings come from the header of the first file by name.
    """
    classified = classify(lines)
    data = classified.where((F.col("kind") == "data") & (F.size("fields") == F.size("header_names")))
    cells = data.select(
        F.explode(F.arrays_zip(F.col("header_names").alias("name"), F.col("fields").alias("raw"))).alias("c")
    ).select(F.col("c.name").alias("name"), F.trim(unquote(F.col("c.raw"))).alias("v"))
    filled = cells.where(F.col("v").isNotNull() & (F.col("v") != ""))
    stats = filled.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("v").rlike(INTEGER_TEXT) & F.col("v").try_cast("int").isNotNull()).alias("n_int"),
        F.count_if(F.col("v").rlike(INTEGER_TEXT) & F.col("v").try_cast("bigint").isNotNull()).alias("n_long"),
        F.count_if((F.col("v").rlike(DECIMAL_TEXT) | (F.col("v") == "NaN")) & F.col("v").try_cast("double").isNotNull()).alias("n_double"),
    )
    dtype = (
        F.when(F.col("n").isNull() | (F.col("n") == 0), F.lit("string"))
        .when(F.col("n_int") == F.col("n"), F.lit("int"))
        .when(F.col("n_long") == F.col("n"), F.lit("bigint"))
        .when(F.col("n_double") == F.col("n"), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    first = headers(split_fields(lines)).orderBy("file_name").limit(1)
    layout = first.select(
        F.posexplode(F.arrays_zip(F.col("header_names").alias("name"), F.col("header_spelling").alias("spelt")))
    ).select((F.col("pos") + 1).cast("int").alias("position"), F.col("col.name").alias("name"),
             F.col("col.spelt").alias("column_name"))
    # The layout has one row per header column of one file.
    return layout.join(F.broadcast(stats), "name", "left").select("position", "column_name", dtype.alias("data_type"))


def csv_file_lines(spark: SparkSession, path: str, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """(file_name, line_no, line) of every line of the text files under ``path``.

    Large files are read in several splits at once.  A line's number is its place in its split plus
    the lines of the splits before it, which are counted first.  A byte-order mark is left out.
    """
    text = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"),
    )
    splits = text.groupBy("file_name", "split").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("lines").over(earlier), F.lit(0))
    splits, size = written_once(splits.select("file_name", "split", (before - F.col("first") + 1).alias("shift")))
    numbered = text.join(F.broadcast(splits) if size <= broadcast_bytes else splits, ["file_name", "split"])
    line_no = F.col("at") + F.col("shift")
    line = F.when(line_no == 1, F.regexp_replace("line", "^\ufeff", "")).otherwise(F.col("line"))
    return numbered.select("file_name", line_no.alias("line_no"), line.alias("line"))


def read_csv_files(spark: SparkSession, path: str, columns: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """Rows of the CSV files with a header row under ``path``.

    With ``columns`` (name, type) nothing is inferred, files may order their columns
    differently, and lines that don't parse are left out; :func:`write_ingested` on
    :func:`csv_file_lines` also keeps those.  Without ``columns`` types are inferred in a
    distributed pass, and all files must share one header.
    """
    if columns is None:
        return spark.read.option("header", True).option("quote", '"').option("escape", '"').option("inferSchema", True).csv(path)
    return ingest(csv_file_lines(spark, path), columns)[0].select(*[name for name, _ in columns])
