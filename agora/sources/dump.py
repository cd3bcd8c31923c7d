"""Reader for forum dumps: four tab-separated text files.

A dump folder holds ``posts.csv``, ``comments.csv``, ``users.csv`` and
``badges.csv``, or the same four compressed as ``.csv.gz``.  Each line is one
record split on every tab, with no quoting; a line starting with its file's
header prefix is a header wherever it appears.  Fields past the schema's
width are ignored.  A line with too few fields or a malformed field is *bad*:
typed reads leave it out and the quarantine lists it with a reason.  Typed
tables can be written back as such a folder.

All typing is built-in column expressions over ``spark.read.text``, so the
scan splits across the cluster (plain text) and decoding is code-generated.
Gzip files cannot be split; each is read by one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegerType, StringType, ArrayType, TimestampNTZType

from agora.functions import fields as dec
from agora.functions.arrays import with_computed
from agora.session import path_exists


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # int, timestamp, date, text, base64 or tags
    null_tokens: tuple[str, ...] = ()


@dataclass(frozen=True)
class DumpFile:
    table: str
    file_name: str
    header_prefix: str
    fields: tuple[Field, ...]


# File layout of each dump table: field order, encoding and null tokens.
POSTS = DumpFile("posts", "posts.csv", '"Id"', (
    Field("id", "int"),
    Field("post_type_id", "int"),
    Field("creation_date", "timestamp", ("NULL",)),
    Field("score", "int"),
    Field("view_count", "int"),
    Field("body", "base64"),
    Field("owner_user_id", "int", ("NULL",)),
    Field("last_activity_date", "timestamp"),
    Field("title", "text"),
    Field("tags", "tags"),
    Field("answer_count", "int"),
    Field("comment_count", "int"),
    Field("favorite_count", "int"),
    Field("close_date", "timestamp", ("NULL",)),
))
COMMENTS = DumpFile("comments", "comments.csv", '"PostId"', (
    Field("post_id", "int"),
    Field("score", "int"),
    Field("text", "base64"),
    Field("creation_date", "timestamp"),
    Field("user_id", "int"),
))
USERS = DumpFile("users", "users.csv", '"Id"', (
    Field("id", "int"),
    Field("reputation", "int"),
    Field("created_at", "date", ("NULL",)),
    Field("display_name", "text"),
    Field("last_access_date", "date", ('"', "NULL")),
    Field("about_me", "text", ("NULL",)),
    Field("views", "int", ("NULL",)),
    Field("up_votes", "int"),
    Field("down_votes", "int"),
))
BADGES = DumpFile("badges", "badges.csv", '"UserId"', (
    Field("user_id", "int"),
    Field("name", "text"),
    Field("date", "timestamp", ("NULL",)),
    Field("class_number", "int"),
))

DUMP_FILES: dict[str, DumpFile] = {f.table: f for f in (POSTS, COMMENTS, USERS, BADGES)}
TABLE_OF_FILE: dict[str, str] = {f.file_name: f.table for f in DUMP_FILES.values()}

_TYPES: dict[str, DataType] = {
    "int": IntegerType(),
    "timestamp": TimestampNTZType(),
    "date": DateType(),
    "text": StringType(),
    "base64": StringType(),
    "tags": ArrayType(StringType()),
}


def _decode(kind: str, raw: Column) -> tuple[Column, Column]:
    if kind == "int":
        return dec.strict_int(raw)
    if kind == "timestamp":
        return dec.strict_timestamp(raw)
    if kind == "date":
        value, ok = dec.strict_timestamp(raw)
        return value.cast("date"), ok
    if kind == "base64":
        return dec.strict_base64_text(raw)
    if kind == "tags":
        return dec.tag_list(raw)
    return dec.plain_text(raw)


def _typed_columns(spec: DumpFile, parts: Column) -> tuple[list[Column], Column]:
    """Typed field columns of a split line and the reason it is bad (null when good)."""
    width = len(spec.fields)
    values: list[Column] = []
    reason = F.when(F.size(parts) < width, F.concat(F.size(parts).cast("string"), F.lit(f" fields, {width} needed")))
    for i, field in enumerate(spec.fields):
        raw = F.get(parts, i)
        value, ok = _decode(field.kind, raw)
        if field.null_tokens:
            is_null = raw.isin(*field.null_tokens)
            value = F.when(is_null, F.lit(None).cast(_TYPES[field.kind])).otherwise(value)
            ok = is_null | ok
        values.append(value.cast(_TYPES[field.kind]).alias(field.name))
        reason = reason.when(~ok, F.lit(f"bad {field.kind} in {field.name}"))
    return values, reason


def is_header(spec: DumpFile, line: Column) -> Column:
    return line.startswith(spec.header_prefix)


def classify(lines: DataFrame, table: str, line_col: str = "line") -> DataFrame:
    """Data lines of one dump file with typed fields, the raw line and ``reason``.

    Header lines are dropped.  ``reason`` is null for a good line and names
    the first failure otherwise.  Other columns of ``lines`` are kept.  A line
    is split once, not anew for each field that is read or tested.
    """
    spec = DUMP_FILES[table]
    line = F.col(line_col)
    values, reason = _typed_columns(spec, F.col("_parts"))
    return (with_computed(lines.where(~is_header(spec, line)), "_parts", F.split(line, "\t", -1))
            .select("*", *values, reason.alias("reason")).drop("_parts"))


def typed(lines: DataFrame, table: str, line_col: str = "line") -> DataFrame:
    """Good lines of one dump file as the typed table."""
    names = [f.name for f in DUMP_FILES[table].fields]
    return classify(lines, table, line_col).where(F.col("reason").isNull()).select(*names)


def quarantined(lines: DataFrame, table: str, line_col: str = "line") -> DataFrame:
    """Bad lines of one dump file: file_name, line and reason."""
    spec = DUMP_FILES[table]
    return (classify(lines, table, line_col)
            .where(F.col("reason").isNotNull())
            .select(F.lit(spec.file_name).alias("file_name"), F.col(line_col).alias("line"), "reason"))


def data_line_count(lines: DataFrame, table: str, line_col: str = "line") -> DataFrame:
    """One row: table_name and the number of non-header lines, bad ones included."""
    spec = DUMP_FILES[table]
    return (lines.where(~is_header(spec, F.col(line_col)))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("table_name"), "row_count"))


def without_carriage_return(line: str) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or folder, without line breaks (LF or CR LF).

    Only a line feed ends a line; a carriage return elsewhere is part of a field.
    """
    return spark.read.text(path, lineSep="\n").select(without_carriage_return("value").alias("line"))


def read_lines_in_place(spark: SparkSession, path: str) -> DataFrame:
    """Lines as ``read_lines`` gives them, with ``place``, which orders them as the files do."""
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id())
    return spark.read.text(path, lineSep="\n").select(without_carriage_return("value").alias("line"), place.alias("place"))


def dump_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Paths of the four files, all plain when ``posts.csv`` exists, else all gzip.

    One existence test decides for all four, so a folder holding both forms
    is never read twice.
    """
    base = folder.rstrip("/")
    suffix = "" if path_exists(spark, f"{base}/posts.csv") else ".gz"
    return {t: f"{base}/{spec.file_name}{suffix}" for t, spec in DUMP_FILES.items()}


def load_dump_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One typed table of a dump folder (plain or gzip, as ``dump_paths`` decides)."""
    return typed(read_lines(spark, dump_paths(spark, folder)[table]), table)


def load_dump(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All four typed tables of a dump folder."""
    paths = dump_paths(spark, folder)
    return {t: typed(read_lines(spark, p), t) for t, p in paths.items()}


def dump_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw data lines per file before typing; headers removed, bad lines counted."""
    paths = dump_paths(spark, folder)
    frames = [data_line_count(read_lines(spark, paths[t]), t) for t in DUMP_FILES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dump_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every bad data line of the dump, with its file name and a reason."""
    paths = dump_paths(spark, folder)
    frames = [quarantined(read_lines(spark, paths[t]), t) for t in DUMP_FILES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def as_lines(table_rows: DataFrame, table: str) -> DataFrame:
    """``table_rows`` as lines of their dump file, in column ``line``; nulls become ``NULL``.

    The format has no quoting, so tabs and line breaks in plain text become spaces.
    """
    def raw(field: Field) -> Column:
        c = F.col(field.name)
        if field.kind in ("timestamp", "date"):
            return F.substring(c.cast("timestamp_ntz").cast("string"), 1, 19)
        if field.kind == "base64":
            # Some Spark versions break the result into lines.
            return F.translate(F.base64(F.encode(c, "UTF-8")), "\r\n", "")
        if isinstance(table_rows.schema[field.name].dataType, ArrayType):
            c = F.concat(F.lit("<"), F.array_join(c, "><"), F.lit(">"))
        return F.translate(c.cast("string"), "\t\r\n", "   ")

    fields = [F.coalesce(raw(f), F.lit("NULL")) for f in DUMP_FILES[table].fields]
    return table_rows.select(F.concat_ws("\t", *fields).alias("line"))


def write_dump(tables: dict[str, DataFrame], folder: str) -> None:
    """Write typed tables as a dump folder in plain text, replacing the files of an earlier one."""
    for table, rows in tables.items():
        as_lines(rows, table).write.mode("overwrite").text(f"{folder.rstrip('/')}/{DUMP_FILES[table].file_name}")
