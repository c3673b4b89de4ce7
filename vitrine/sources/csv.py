"""Headed CSV files that round-trip text exactly.

Values holding quotes, separators or line breaks are quoted with quotes
doubled, so LF and CRLF inside values, commas, tabs and padding survive. NULL
is written as an empty unquoted field and the empty string as "", and reading
keeps the two apart. Reading uses an explicit schema and multi-line parsing
(one task per file, so writers keep files to partition size).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.session import scratch_path

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# When reading, an empty unquoted field comes back as this marker and is then
# turned into NULL; a quoted "" stays the empty string. A value consisting of
# exactly one NUL character would also read as NULL.
_NULL_MARKER = "\u0000"


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headed CSV files under ``path``, replacing what was there."""
    df.write.mode(mode).options(**_COMMON, nullValue="", emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files written by ``write_csv`` (or any RFC 4180 export)."""
    return (spark.read.schema(schema)
            .options(**_COMMON, nullValue=_NULL_MARKER, emptyValue="", multiLine="true", mode="FAILFAST")
            .csv(path))


HEADER = "_header"
POSITION = "_position"
INDEX_COLUMN = "_c0"  # what a column with a blank header is called


def read_csv_files(files: DataFrame, name: str = "file_name", content: str = "content") -> DataFrame:
    """Records of whole CSV files held in a table, with columns matched by header name.

    ``content`` is a file's bytes: UTF-8 with a header line, records ending in
    LF. The files may have different columns in any order. Returns ``name``, every column that
    any of the files has, as text, and ``_header``, the names of the columns that the record's own file
    has; its other columns are null. Empty fields are null or empty text.
    ``_position`` ascends with the records of a file. Columns called like one of these are left out.

    The bytes are written to the shared folder as files, one folder per header line, so
    that Spark's CSV reader takes them in parallel: a task reads one file at a time.
    """
    spark = files.sparkSession
    path = scratch_path(spark, "csv-files")
    text = F.regexp_replace(F.col(content).cast("string"), "^\ufeff", "")
    line = F.regexp_replace(F.substring_index(text, "\n", 1), "\r$", "")
    (files.select(name, text.alias("value"), F.sha1(line).alias("_layout")).filter(F.length("value") > 0)
     .write.partitionBy("_layout", name).text(path))
    layouts = files.select(line.alias("line")).filter("line is not null").distinct()
    width = layouts.agg(F.max(F.size(F.split("line", ",")))).first()[0] or 1
    fields = [f"c{i}" for i in range(width)]
    titles = F.from_csv("line", ", ".join(f"{f} string" for f in fields), {"quote": '"', "escape": '"'})
    named = F.array(*[F.coalesce(F.col("titles")[f], F.lit(INDEX_COLUMN)) for f in fields])
    # A header shorter than the widest one has no titles beyond its own commas.
    layouts = (layouts.withColumn("titles", titles)
               .select(F.sha1("line").alias("_layout"), F.slice(named, F.lit(1), F.size(F.split("line", ","))).alias(HEADER)))
    # One short name for each different column.
    names = [r[0] for r in layouts.select(F.explode(HEADER)).distinct().orderBy("col").collect() if r[0] not in (name, HEADER, POSITION)]
    schema = T.StructType([T.StructField(f, T.StringType()) for f in [*fields, "_layout", name]])
    # A file is read by one task from its first record to its last.
    records = spark.read.schema(schema).options(**_COMMON, multiLine="true").csv(path).withColumn(POSITION, F.monotonically_increasing_id())
    values = F.array(*fields)
    return records.join(layouts, "_layout").select(
        name, HEADER, POSITION, *[F.get(values, (F.array_position(HEADER, column) - 1).cast("int")).alias(column) for column in names])
