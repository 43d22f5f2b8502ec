"""CSV sources and sinks.

* :func:`read_csv` / :func:`ingest_csv` -- a CSV file with a header and
  inferred types, converted to a typed Parquet table.
* :func:`write_single_csv` -- one CSV part file with a header.
* Uploaded CSV text stored one line per row (``file_name, line_no, line``):
  :func:`infer_uploaded_schema`, :func:`malformed_lines` and
  :func:`ingest_uploaded` turn every uploaded file into a typed table.  All
  files are profiled in one distributed job; values are parsed with Spark's own
  CSV parser (``from_csv``) using the inferred schema.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, UserDefinedType

from tabseg.functions import csvtext
from tabseg.sources.parquet import check_no_overlap, write_parquet


class VectorColumnError(ValueError):
    """CSV cannot hold vector, array, map or struct columns."""


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV with a header; types are inferred unless ``schema`` is given."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def ingest_csv(spark: SparkSession, csv_path: str, parquet_path: str) -> tuple[DataFrame, int]:
    """Convert a CSV file to a typed Parquet table; return it and its row count."""
    df = read_csv(spark, csv_path)
    write_parquet(df, parquet_path)
    table = spark.read.parquet(parquet_path)
    return table, table.count()


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header each, one per partition, replacing ``path``.

    Strings lose surrounding spaces and empty strings read back as NULL, as
    with any Spark CSV output.
    """
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType, StructType, UserDefinedType)):
            raise VectorColumnError(f"column {f.name!r} of type {f.dataType.simpleString()} cannot be written as CSV")
    check_no_overlap(df, path)
    df.write.mode("overwrite").option("header", True).csv(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """:func:`write_csv` into exactly one file; the final write then runs in one task."""
    write_csv(df.repartition(1), path)


# ---- uploaded CSV text --------------------------------------------------------------


def _headers(lines: DataFrame) -> DataFrame:
    """One row per file: header field names (byte order mark removed) and count."""
    first = lines.where(F.col("line_no") == 1)
    names = csvtext.csv_fields(csvtext.strip_bom(F.col("line")))["fields"]
    return first.select("file_name", names.alias("names")).withColumn("n_header", F.size("names"))


def unique_names(names: list[str], taken: tuple[str, ...] = ()) -> list[str]:
    """Column names for a table: empty and repeated ones (in any case) get their position, from 0."""
    lower = [*(n.lower() for n in (*names, *taken))]
    out: list[str] = []
    for i, name in enumerate(names):
        found = name or f"_c{i}"
        if lower.count(found.lower()) > 1:
            found = f"{name}{i}"
        while found.lower() in {n.lower() for n in (*out, *taken)} or (found != name and found.lower() in lower):
            found += "_"
        out.append(found)
    return out


def upload_folder(file_name: str) -> str:
    """A folder name for an uploaded file; different files have different ones.

    Letters, digits, dots and dashes stay.  Anything that could lead to another
    folder, or that Spark would skip, is escaped.
    """
    name = quote(file_name, safe="")
    if not name or name[0] in "._":
        name = f"%{ord(name[0]):02X}{name[1:]}" if name else "%"
    return name if len(name) <= 200 else f"{name[:150]}-{hashlib.sha256(file_name.encode()).hexdigest()}"


def _join_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    return lines.join(headers, "file_name")


def _data_lines(lines: DataFrame) -> DataFrame:
    return lines.where((F.col("line_no") > 1) & (F.col("line") != ""))


def infer_uploaded_schema(lines: DataFrame) -> DataFrame:
    """``(file_name, position, column_name, data_type)`` for every uploaded file.

    Types are decided over all non-empty values of each field of the data
    lines: int, bigint, decimal(p,0), double, boolean, date, timestamp, else
    string (also for a field with no value).  Fields past the header's count
    are ignored.  One grouped aggregation covers every file and field.
    """
    headers = _headers(lines)
    tokens = (
        _join_headers(_data_lines(lines), headers.select("file_name", "n_header"))
        .select("file_name", "n_header", F.posexplode(csvtext.csv_fields(F.col("line"))["fields"]).alias("pos", "token"))
        .where(F.col("pos") < F.col("n_header"))
        .where(F.col("token") != "")
    )
    flags = csvtext.token_flags(F.col("token"))
    stats = tokens.groupBy("file_name", "pos").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.bool_and(v).alias(k) for k, v in flags.items()],
        F.max(F.when(flags["integral"], csvtext.integer_digits(F.col("token")))).alias("digits"),
    )
    data_type = (
        F.when(F.col("n").isNull(), "string")
        .when(F.col("int32"), "int")
        .when(F.col("int64"), "bigint")
        .when(
            F.col("integral") & (F.col("digits") <= csvtext.MAX_DECIMAL_DIGITS),
            F.format_string("decimal(%d,0)", F.col("digits")),
        )
        .when(F.col("number"), "double")
        .when(F.col("boolean"), "boolean")
        .when(F.col("date"), "date")
        .when(F.col("timestamp"), "timestamp")
        .otherwise("string")
    )
    names = headers.select("file_name", F.posexplode("names").alias("pos", "column_name"))
    return names.join(stats, ["file_name", "pos"], "left").select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "column_name",
        data_type.alias("data_type"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, reason, line)`` for data lines that do not fit the header.

    Reasons, first match wins: ``unclosed quote``, ``too many fields``,
    ``too few fields``.  Empty lines are skipped.
    """
    n = F.size("split.fields")
    reason = (
        F.when(F.col("split.unclosed"), "unclosed quote")
        .when(n > F.col("n_header"), "too many fields")
        .when(n < F.col("n_header"), "too few fields")
    )
    return (
        _join_headers(_data_lines(lines), _headers(lines).select("file_name", "n_header"))
        .withColumn("split", csvtext.csv_fields(F.col("line")))
        .select("file_name", "line_no", reason.alias("reason"), "line")
        .where(F.col("reason").isNotNull())
    )


@dataclass
class UploadedFile:
    file_name: str
    names: list[str]
    types: list[str]

    def ddl(self) -> str:
        return ", ".join(f"c{i} {t}" for i, t in enumerate(self.types))


def uploaded_schemas(lines: DataFrame) -> list[UploadedFile]:
    """The inferred schema of every file, collected (one row per file and field)."""
    by_file: dict[str, list[tuple[int, str, str]]] = {}
    for r in infer_uploaded_schema(lines).collect():
        by_file.setdefault(r["file_name"], []).append((r["position"], r["column_name"], r["data_type"]))
    out = []
    for name in sorted(by_file):
        cols = sorted(by_file[name])
        out.append(UploadedFile(name, [c[1] for c in cols], [c[2] for c in cols]))
    return out


def typed_rows(lines: DataFrame, upload: UploadedFile, exclude: DataFrame | None = None, line_no: str | None = None) -> DataFrame:
    """The data lines of one file parsed into its inferred types by Spark's CSV parser.

    With ``line_no``, a first column of that name holds each line's number.
    """
    rows = _data_lines(lines.where(F.col("file_name") == upload.file_name))
    if exclude is not None:
        rows = rows.join(exclude.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    parsed = F.from_csv(
        F.col("line"),
        upload.ddl(),
        {"mode": "PERMISSIVE", "dateFormat": csvtext.DATE_FORMAT, "timestampFormat": csvtext.TIMESTAMP_FORMAT},
    ).alias("r")
    names = unique_names(upload.names, (line_no, "prediction") if line_no else ())
    return rows.select("line_no", parsed).select(
        *([F.col("line_no").alias(line_no)] if line_no else []), *[F.col(f"r.c{i}").alias(name) for i, name in enumerate(names)]
    )


def uploaded_row_counts(lines: DataFrame) -> DataFrame:
    """``(file_name, row_count, column_count)``: non-empty data lines and header fields."""
    counts = _data_lines(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("row_count"))
    return (
        _headers(lines)
        .join(counts, "file_name", "left")
        .select(
            "file_name",
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
            F.col("n_header").cast("int").alias("column_count"),
        )
    )


def lines_by_file(lines: DataFrame, out_dir: str) -> DataFrame:
    """Uploaded lines stored apart for each file, so that reading one file reads no other."""
    path = f"{out_dir}/_lines"
    lines.select("line_no", "line", "file_name").write.mode("overwrite").partitionBy("file_name").parquet(path)
    return lines.sparkSession.read.schema("line_no bigint, line string, file_name string").parquet(path)


def ingest_uploaded(
    lines: DataFrame, out_dir: str, quarantine: bool = False
) -> DataFrame:
    """Write one typed Parquet table per uploaded file under ``out_dir``, in its :func:`upload_folder`.

    With ``quarantine``, malformed lines go to ``out_dir/_quarantine`` and
    only the remaining lines are ingested.  Returns the per-file row and
    column counts (of all non-empty data lines).
    """
    check_no_overlap(lines, out_dir)
    bad = None
    if quarantine:
        bad = malformed_lines(lines)
        write_parquet(bad, f"{out_dir}/_quarantine")
        bad = lines.sparkSession.read.parquet(f"{out_dir}/_quarantine")
    stored = lines_by_file(lines, out_dir)
    for upload in uploaded_schemas(lines):
        write_parquet(typed_rows(stored, upload, bad), f"{out_dir}/{upload_folder(upload.file_name)}")
    return uploaded_row_counts(lines)
