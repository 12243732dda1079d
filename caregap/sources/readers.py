"""Readers for the landed feed formats.

Every reader takes paths, declares its schema and binds columns by header
name, so identifiers keep their exact text (leading zeros, spaces) and no
type depends on a sample of the data.  Text formats are read with Spark's
splittable CSV and JSON scans; only spreadsheet workbooks, which Spark has no
source for, are parsed in Python, one file per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caregap.config import as_date
from caregap.sources import schemas

ATTRIBUTE_FIELDS = tuple(f.name for f in schemas.FACILITY_ATTRIBUTES.fields)

# Columns the utilization feed may carry that the pipeline keeps, in order.
UTILIZATION_ALLOW_LIST = (
    "Rndrng_NPI", "Rndrng_Prvdr_Last_Org_Name", "Rndrng_Prvdr_First_Name", "Rndrng_Prvdr_MI",
    "Rndrng_Prvdr_Crdntls", "Rndrng_Prvdr_Gndr", "Rndrng_Prvdr_Ent_Cd", "Rndrng_Prvdr_St1",
    "Rndrng_Prvdr_City", "Rndrng_Prvdr_State_Abrvtn", "Rndrng_Prvdr_State_FIPS",
    "Rndrng_Prvdr_Zip5", "Rndrng_Prvdr_RUCA", "Rndrng_Prvdr_RUCA_Desc", "Rndrng_Prvdr_Type",
    "Rndrng_Prvdr_Mdcr_Prtcptg_Ind", "HCPCS_Cd", "HCPCS_Desc", "Tot_Srvcs", "Tot_Benes",
    "Tot_Srvcs_Benes", "Avg_Sbmtd_Chrg", "Avg_Mdcr_Alowd_Amt", "Avg_Mdcr_Pymt_Amt",
)


def stamp_load(df: DataFrame, as_of=None) -> DataFrame:
    """Add the ``load_date`` column: the snapshot date of this load."""
    return df.select("*", F.lit(as_date(as_of)).alias("load_date"))


def flatten_facility_features(features: DataFrame, as_of=None) -> DataFrame:
    """One row per saved facility feature: attribute fields, then coordinates.

    ``longitude`` is geometry.x and ``latitude`` geometry.y, null when the
    geometry (or that coordinate) is null.
    """
    return features.select(
        *[F.col(f"attributes.{n}").alias(n) for n in ATTRIBUTE_FIELDS],
        F.col("geometry.x").cast("double").alias("longitude"),
        F.col("geometry.y").cast("double").alias("latitude"),
        F.lit(as_date(as_of)).alias("load_date"),
        *[F.col(c) for c in features.columns if c == "source"],
    )


def read_feature_pages(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Features of saved result pages of the facility map service, with their ``source`` file.

    Pages are JSON documents with a ``features`` array; an empty one
    contributes no rows.  A coordinate that is no number stops the read with
    the file and column.
    """
    text_point = "struct<x: string, y: string>"
    page = f"features array<struct<attributes: {schemas.FACILITY_ATTRIBUTES.simpleString()}, geometry: {text_point}>>"
    pages = spark.read.schema(page).option("multiLine", True).json(paths)
    rows = pages.select(F.explode("features").alias("f"), F.col("_metadata.file_path").alias("source"))
    point = F.struct(*[
        _typed(F.col(f"f.geometry.{axis.name}"), axis, F.col("source")).alias(axis.name)
        for axis in schemas.FACILITY_FEATURES["geometry"].dataType.fields
    ])
    return rows.select("f.attributes", F.when(F.col("f.geometry").isNotNull(), point).alias("geometry"), "source")


def read_facility_feature_pages(spark: SparkSession, paths: str | list[str],
                                as_of=None) -> DataFrame:
    """Saved result pages of the facility map service, flattened to one row per feature."""
    return flatten_facility_features(read_feature_pages(spark, paths).drop("source"), as_of)


def keep_utilization_columns(lines: DataFrame,
                             allow: tuple[str, ...] = UTILIZATION_ALLOW_LIST) -> DataFrame:
    """Keep the allow-listed columns the feed has, in list order."""
    present = set(lines.columns)
    return lines.select(*[F.col(f"`{c}`") for c in allow if c in present])


# Null marker for the CSV parser: a character that never occurs in the feeds,
# so only an empty unquoted field is null and a quoted empty field ("") stays
# an empty text.
NO_NULL_TOKEN = "\u0000"

# Bytes at the start of a file in which its header and first rows are looked for.
HEAD_BYTES = 1 << 20

# Up to this size a file is read by one task, whatever it holds.
WHOLE_FILE_BYTES = 128 << 20


def _first_records(path: str, count: int, encoding: str) -> list[list[str]]:
    """The first ``count`` comma-separated records of a file, quoted line breaks included.

    Reads only the head of the file.  Bytes that the encoding cannot hold
    become lone surrogates.  Raises ``csv.Error`` for an unclosed quote.
    """
    import csv
    import io
    from itertools import islice

    codec = "utf-8-sig" if encoding.upper() == "UTF-8" else encoding
    text = _head(path, HEAD_BYTES).decode(codec, errors="surrogateescape")
    return list(islice(csv.reader(io.StringIO(text, newline=""), strict=True), count))


def _head(path: str, size: int) -> bytes:
    from pyarrow import fs as pafs

    # Spark's names for S3 are unknown to pyarrow.
    scheme, found, rest = path.partition("://")
    uri = f"s3://{rest}" if found and scheme in ("s3a", "s3n") else path
    filesystem, inner = pafs.FileSystem.from_uri(uri)
    with filesystem.open_input_stream(inner) as stream:
        return stream.read(size)


def _headers(encoding: str):
    """mapInPandas function: the header record of each listed file."""
    import pandas as pd

    def run(batches):
        for batch in batches:
            heads = [next(iter(_first_records(p, 1, encoding)), []) for p in batch["path"]]
            yield batch.assign(header=pd.Series(heads, index=batch.index, dtype=object))

    return run


def _records_cross_lines(spark: SparkSession, paths: list[str]) -> set[str]:
    """``source`` of those files in which a record may go on after the end of a line.

    A line that ends within quotes still holds a quote when its complete quoted
    fields are taken out.  So that a scan by lines gives the same rows, files with
    lone carriage returns, mixed line ends or lines of spaces alone count as well.
    """
    value = F.col("value")
    rest = F.regexp_replace(F.replace(value, F.lit('""'), F.lit("")), r'(^|,)"[^"\r]*"|\r\z', "")
    crosses = F.when(value.contains('"') | value.contains("\r"), rest.rlike(r'["\r]')).otherwise(False)
    blank = value.rlike(r"^[\x00-\x20]*[\x00-\x0C\x0E-\x20]\r?$")
    files = spark.read.option("lineSep", "\n").text(paths).groupBy(F.col("_metadata.file_path").alias("source")).agg(
        F.bool_or(crosses | blank | value.contains("\x00")).alias("open"),
        F.count_if(value.endswith("\r")).alias("returns"), F.count("value").alias("lines"))
    # The last line may lack its end.
    return {r["source"] for r in files.where("open OR returns > 0 AND returns < lines - 1").collect()}


def _typed(value: Column, field: T.StructField, path: Column) -> Column:
    """Text as its declared type; a value that does not fit stops the read and is named."""
    if isinstance(field.dataType, T.StringType):
        return value
    typed = value.try_cast(field.dataType)
    return F.when(value.isNotNull() & typed.isNull(), F.raise_error(F.concat(
        F.lit(f"column {field.name} holds a value that is no {field.dataType.simpleString()}: "),
        value, F.lit(" in "), path,
    ))).otherwise(typed)


def read_csv_text(spark: SparkSession, paths: str | list[str], schema: T.StructType,
                  encoding: str = "UTF-8", line_breaks: bool = False, source: bool = False) -> DataFrame:
    """Read comma-separated files with header rows, binding columns by name.

    The files' headers are read first, from their heads alone; files with the
    same header are then read by one native scan that parses only the wanted
    columns.  Every field is read as text (no sample decides a type and codes
    keep their zeros), then cast to its declared type.  A name absent from a
    header gives null.  Empty unquoted fields become null; quoted fields keep
    commas, doubled quotes and surrounding spaces.  A value that does not fit
    its type stops the read with the file, column and value.  A file that
    starts with ``#`` is a placeholder without rows.

    ``line_breaks`` also accepts line breaks within quotes.  Large files are then
    searched for such breaks first: a file that has some is read by one task,
    all others are split.  ``source`` adds the path of each row's file.
    """
    files = spark.read.format("binaryFile").load(paths).select(
        "path", "length", F.col("_metadata.file_path").alias("source"))
    found = [row for row in files.mapInPandas(
        _headers(encoding), "path string, length long, source string, header array<string>").collect()
        if row["header"] and not row["header"][0].startswith("#")]
    large = {row["source"]: row["path"] for row in found if line_breaks and row["length"] > WHOLE_FILE_BYTES}
    split = large.keys() - _records_cross_lines(spark, list(large.values())) if large else set()
    layouts: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for row in found:
        whole = line_breaks and row["source"] not in split
        layouts.setdefault((tuple(row["header"]), whole), []).append(row["path"])
    parts = [_scan_layout(spark, sorted(same), header, schema, encoding, whole)
             for (header, whole), same in sorted(layouts.items())]
    if not parts:
        parts = [empty_feed(spark, schema)]
    if not source:
        parts = [part.drop("source") for part in parts]
    return reduce(DataFrame.unionByName, parts)


def empty_feed(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """No rows, with the declared columns and ``source``."""
    return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("source", T.StringType())]))


def _scan_layout(spark: SparkSession, paths: list[str], header: tuple[str, ...],
                 schema: T.StructType, encoding: str, whole: bool) -> DataFrame:
    """Files that share one header, as the declared columns and ``source``; ``whole`` files are not split."""
    fields = T.StructType([T.StructField(f"_c{i}", T.StringType(), True) for i in range(len(header))])
    lines = (
        spark.read.schema(fields).option("header", True).option("escape", '"')
        .option("encoding", encoding).option("mode", "PERMISSIVE").option("multiLine", whole)
        .option("nullValue", NO_NULL_TOKEN).csv(paths)
    )
    columns = []
    for f in schema.fields:
        if f.name not in header:
            value = F.lit(None).cast(f.dataType)
        else:
            value = _typed(F.col(f"_c{header.index(f.name)}"), f, F.col("_metadata.file_path"))
        columns.append(value.alias(f.name))
    return lines.select(*columns, F.col("_metadata.file_path").alias("source"))


CSV_FEED = schemas.COUNTY_SPENDING


def read_csv_feed(spark: SparkSession, paths: str | list[str],
                  schema: T.StructType = CSV_FEED) -> DataFrame:
    """A comma-separated feed with a header row (spending by default)."""
    return read_csv_text(spark, paths, schema)


def read_latin1_census(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The census population file, encoded ISO-8859-1 (Latin-1)."""
    return read_csv_text(spark, paths, schemas.COUNTY_POPULATION, encoding="ISO-8859-1")


def read_utilization_csv(spark: SparkSession, paths: str | list[str], line_breaks: bool = False,
                         source: bool = False) -> DataFrame:
    """The large utilization CSV feed: identifiers as text, measures typed.

    ``landed_at`` is ISO-8601 UTC text and becomes a timestamp.  The options
    are those of ``read_csv_text``.
    """
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if f.name == "landed_at" else f.dataType, True)
        for f in schemas.PROVIDER_LINES.fields
    ])
    df = read_csv_text(spark, paths, text_schema, line_breaks=line_breaks, source=source)
    return df.withColumn("landed_at", F.to_timestamp("landed_at"))


# Spreadsheet workbooks ----------------------------------------------------------

_SHEET_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as ``C12``."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def first_sheet_rows(content: bytes) -> list[list[str | None]]:
    """Cell texts of the first sheet of a zipped-XML workbook, row by row.

    Shared and inline strings come back as their text; numbers as the
    stored decimal text; empty cells as None.
    """
    import io
    import xml.etree.ElementTree as ET
    import zipfile

    with zipfile.ZipFile(io.BytesIO(content)) as book:
        names = set(book.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(book.read("xl/sharedStrings.xml"))
            for si in root.iter(f"{_SHEET_NS}si"):
                shared.append("".join(t.text or "" for t in si.iter(f"{_SHEET_NS}t")))
        workbook = ET.fromstring(book.read("xl/workbook.xml"))
        first = next(workbook.iter(f"{_SHEET_NS}sheet"))
        rel_id = first.get(f"{_REL_NS}id")
        rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{_PKG_REL_NS}Relationship")
                      if r.get("Id") == rel_id)
        path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        sheet = ET.fromstring(book.read(path))
    rows: list[list[str | None]] = []
    for row in sheet.iter(f"{_SHEET_NS}row"):
        cells: dict[int, str | None] = {}
        for pos, c in enumerate(row.iter(f"{_SHEET_NS}c")):
            ref = c.get("r")
            col = _column_index(ref) if ref else pos
            kind = c.get("t")
            v = c.find(f"{_SHEET_NS}v")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{_SHEET_NS}t"))
            elif v is None or v.text is None:
                text = None
            elif kind == "s":
                text = shared[int(v.text)]
            else:
                text = v.text
            cells[col] = text
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _workbook_rows(schema: T.StructType):
    """mapInPandas function: each input row is one workbook file's content."""
    import pandas as pd

    names = [f.name for f in schema.fields]

    def parse(batches):
        for batch in batches:
            out: list[list] = []
            for path, content in zip(batch["path"], batch["content"]):
                rows = first_sheet_rows(bytes(content))
                if not rows:
                    continue
                header = [h.strip() if isinstance(h, str) else h for h in rows[0]]
                pos = {h: i for i, h in enumerate(header) if h is not None}
                for row in rows[1:]:
                    if not any(v is not None for v in row):
                        continue
                    out.append([row[pos[n]] if n in pos and pos[n] < len(row) else None
                                for n in names] + [path])
            yield pd.DataFrame(out, columns=[*names, "source"], dtype=object)

    return parse


def read_workbooks(spark: SparkSession, paths: str | list[str], schema: T.StructType,
                   source: bool = False) -> DataFrame:
    """Rows of the first sheet of every workbook, the first row being the header.

    Spark has no spreadsheet source, so each file is loaded whole as binary
    (one row per file, spread over tasks) and parsed with the standard zip
    and XML libraries inside the task.  Cells are bound by header name and
    cast to the declared types; later sheets are ignored.  ``source`` adds the
    path of each row's file.
    """
    text_schema = T.StructType([
        T.StructField(name, T.StringType(), True) for name in (*schema.names, "source")])
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    rows = files.mapInPandas(_workbook_rows(schema), text_schema)
    return rows.select(*[_typed(F.col(f.name), f, F.col("source")).alias(f.name) for f in schema.fields],
                       *(["source"] if source else []))


def read_workbooks_or_text(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """Workbooks and comma-separated files, told apart by their first bytes, with ``source``."""
    heads = spark.read.format("binaryFile").load(paths).select("path").mapInPandas(
        _first_bytes(len(ZIP_MAGIC)), "path string, head binary").collect()
    books = [r["path"] for r in heads if bytes(r["head"]) == ZIP_MAGIC]
    texts = [r["path"] for r in heads if bytes(r["head"]) != ZIP_MAGIC]
    parts = [read_workbooks(spark, books, schema, source=True)] if books else []
    if texts:
        parts.append(read_csv_text(spark, texts, schema, line_breaks=True, source=True))
    return reduce(DataFrame.unionByName, parts) if parts else empty_feed(spark, schema)


def read_ruca_workbook(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rurality codes from workbooks: ZIP_CODE, STATE as text, RUCA1, RUCA2 as doubles."""
    return read_workbooks(spark, paths, schemas.RUCA_ZIPS)


def is_missing(exc: Exception) -> bool:
    """Whether an error says that a path names no file, and nothing else."""
    if isinstance(exc, AnalysisException):
        return exc.getCondition() == "PATH_NOT_FOUND"
    return isinstance(exc, FileNotFoundError)


ZIP_MAGIC = b"PK\x03\x04"


def _first_bytes(n: int):
    """mapInPandas function: the first ``n`` bytes of each listed file."""
    import pandas as pd

    def run(batches):
        for batch in batches:
            heads = [_head(path, n) for path in batch["path"]]
            yield pd.DataFrame({"path": list(batch["path"]), "head": heads})

    return run


def read_first_available(spark: SparkSession, candidates: list[str],
                         schema: T.StructType = schemas.RUCA_ZIPS,
                         feed: str = "rurality") -> DataFrame:
    """Read the first candidate file that exists, deciding the format by content.

    A file starting with the zip signature is read as a workbook, anything
    else as comma-separated text, whatever its name says.  Raises
    ``FileNotFoundError`` naming the feed when no candidate exists.
    """
    for path in candidates:
        try:
            # Listing a file reads no content; only its first bytes are read, in a task.
            head = (
                spark.read.format("binaryFile").load(path).select("path")
                .mapInPandas(_first_bytes(len(ZIP_MAGIC)), "path string, head binary").first()
            )
        except Exception as exc:
            if is_missing(exc):
                continue
            raise
        if head is None:
            continue
        if bytes(head["head"]) == ZIP_MAGIC:
            return read_workbooks(spark, path, schema)
        return read_csv_text(spark, path, schema)
    raise FileNotFoundError(f"no {feed} feed file found among {candidates}")


def read_or_empty(spark: SparkSession, path: str,
                  schema: T.StructType = schemas.UTILIZATION_CORE) -> DataFrame:
    """Read a comma-separated feed, or an empty typed table when it is absent.

    A file that starts with ``#`` (a placeholder left where a download failed)
    also gives an empty table with exactly the declared columns, which later
    stages accept.  Data lines that start with ``#`` are ordinary lines.
    """
    try:
        return read_csv_text(spark, path, schema)
    except Exception as exc:
        if is_missing(exc):
            return spark.createDataFrame([], schema)
        raise


# Landing-folder header checks -----------------------------------------------------

REQUIRED_COLUMNS = {
    "provider_lines": ("Rndrng_NPI", "Rndrng_Prvdr_Last_Org_Name", "Rndrng_Prvdr_First_Name",
                       "Rndrng_Prvdr_State_Abrvtn", "Rndrng_Prvdr_Zip5", "HCPCS_Cd", "Tot_Srvcs",
                       "Tot_Benes", "Avg_Sbmtd_Chrg", "Avg_Mdcr_Alowd_Amt"),
    "ruca_zips": ("ZIP_CODE", "STATE", "RUCA1", "RUCA2"),
    "county_population": ("STATE", "COUNTY", "STNAME", "CTYNAME", "POPESTIMATE2023"),
    "county_spending": ("state", "county", "expenditure_amount", "fiscal_year"),
}


# Encodings of feeds that are not UTF-8.
FEED_ENCODINGS = {"county_population": "ISO-8859-1"}


def _file_heads(feed: str, needed: tuple[str, ...], rows_checked: int, encoding: str):
    """mapInPandas function: check the header and first rows of each listed file."""
    import csv

    import pandas as pd

    def check(path: str) -> tuple[bool, list[str]]:
        try:
            rows = _first_records(path, rows_checked + 1, encoding)
            parsed = True
        except csv.Error:
            parsed = False
            try:
                rows = _first_records(path, 1, encoding)
            except csv.Error:
                rows = []
        if not rows:
            return False, sorted(needed)
        missing = sorted(set(needed) - set(rows[0]))
        shaped = all(len(row) == len(rows[0]) for row in rows)
        decoded = not any("\udc80" <= c <= "\udcff" for row in rows for cell in row for c in cell)
        return parsed and shaped and decoded and not missing, missing

    def run(batches):
        for batch in batches:
            out = [(p, feed, *check(p)) for p in batch["path"]]
            yield pd.DataFrame(out, columns=["file_path", "feed", "ok", "missing"])

    return run


def validate_feed_headers(spark: SparkSession, feeds: dict[str, str],
                          required: dict[str, tuple[str, ...]] = REQUIRED_COLUMNS,
                          rows_checked: int = 5) -> DataFrame:
    """One row per landed file: (file_path, feed, ok, missing).

    ``feeds`` maps a feed name to the path or glob of its files.  A file is
    ok when its header and first ``rows_checked`` records parse as CSV in the
    feed's encoding
    with the header's number of fields and every required name is in the
    header (case-sensitive); ``missing`` lists the absent names, sorted.
    Files are listed by Spark without reading their content, and each task
    reads only the heads of its files.
    """
    schema = "file_path string, feed string, ok boolean, missing array<string>"
    parts = []
    for feed, path in feeds.items():
        files = spark.read.format("binaryFile").load(path).select("path")
        parts.append(files.mapInPandas(
            _file_heads(feed, required[feed], rows_checked, FEED_ENCODINGS.get(feed, "UTF-8")), schema))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
