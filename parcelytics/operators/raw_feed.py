"""Read landed response files, whole texts of JSON, into raw feed records.

Spark's JSON parser drops the notation of unquoted numbers (``81.50`` becomes ``81.5``) and keeps
the intact part of a broken file. Here numbers are put in quotes first, because a record's
fingerprint covers its fields as written, and a file counts only if it is one whole JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from parcelytics.sources.schemas import RAW_FIELDS

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
RECORD = f"struct<{','.join(f'`{f}`:string' for f in RAW_FIELDS)}>"
# A string, or a number that is no field name. Escapes are set aside before, so a string ends at the next quote.
STRING_OR_NUMBER = r'("[^"]*+")|(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?!\s*+:)'
# Control characters never stand unescaped in JSON, so they can mark places in the text.
BACKSLASH, QUOTE, START, END = "\x01", "\x02", "\x03", "\x04"

UNREADABLE, EMPTY, LOADED = "unreadable", "empty", "loaded"


def with_quoted_numbers(body: Column) -> Column:
    """JSON text with every number as a string of the same digits; NULL if it holds unescaped control characters."""
    plain = F.replace(F.replace(body, F.lit("\\\\"), F.lit(BACKSLASH)), F.lit('\\"'), F.lit(QUOTE))
    marked = F.regexp_replace(plain, STRING_OR_NUMBER, f"$1{START}$2{END}")
    quoted = F.translate(F.replace(marked, F.lit(START + END), F.lit("")), START + END, '""')
    restored = F.replace(F.replace(quoted, F.lit(QUOTE), F.lit('\\"')), F.lit(BACKSLASH), F.lit("\\\\"))
    return F.when(~body.rlike(f"[{BACKSLASH}{QUOTE}{START}{END}]"), restored)


def request_value(path: Column | str, name: str) -> Column:
    """A request value from the folders of a path, such as ``prefecture_code=13``; NULL without such a folder."""
    return F.nullif(F.regexp_extract(path, f"(?:^|/){name}=([^/]+)/", 1), F.lit(""))


def parsed_files(files: DataFrame) -> DataFrame:
    """Add the request values, ``records`` (an array, NULL for what is no object in the list) and ``state``.

    ``files`` holds file_id, path, landed_at and body. A file is ``unreadable`` unless its body is
    one whole JSON object, ``empty`` if that has no list ``data`` with an object in it, and
    otherwise ``loaded``.
    """
    # Text after the object, or a missing end, breaks the object around it. Read as one text, a body
    # with a fault anywhere gives NULL.
    around = F.concat(F.lit('{"body":'), with_quoted_numbers(F.col("body")), F.lit(',"end":true}'))
    whole = F.from_json(around, "struct<body:string,end:boolean>", STRICT)

    def data(item: str) -> Column:
        return F.from_json("_text", f"struct<data:array<{item}>>", STRICT)["data"]

    # Lists that hold other things beside objects are taken apart first.
    each = F.transform(data("string"), lambda x: F.when(x.startswith("{"), F.from_json(x, RECORD, STRICT)))
    return (
        files.withColumn("_whole", whole)
        .withColumn("_text", F.when(F.col("_whole.end") & F.col("body").rlike(r"^[ \t\r\n]*\{"), F.col("_whole.body")))
        .withColumn("records", F.coalesce(data(RECORD), each))
        .select(
            "file_id", "path", "landed_at",
            request_value("path", "prefecture_code").alias("prefecture_code"),
            *[request_value("path", name).try_cast("int").alias(name) for name in ("request_year", "request_quarter")],
            F.when(F.col("_text").isNull(), F.lit(UNREADABLE))
            .when(F.exists("records", lambda r: r.isNotNull()), F.lit(LOADED))
            .otherwise(F.lit(EMPTY))
            .alias("state"),
            "records",
        )
    )


def file_records(parsed: DataFrame) -> DataFrame:
    """One row for each record of :func:`parsed_files`, with its file's columns and its place in the list."""
    # A plain explode lets Spark filter out files without records first, for which it parses every file once more.
    return parsed.select(*[c for c in parsed.columns if c != "records"], F.posexplode_outer("records").alias("record_pos", "_r")).where(
        F.col("_r").isNotNull()).select(*[c for c in parsed.columns if c != "records"], "record_pos", *[F.col(f"_r.{f}").alias(f) for f in RAW_FIELDS])


def as_landed(parsed: DataFrame) -> DataFrame:
    """The records of :func:`parsed_files` as loads take them, each file standing for a response."""
    return file_records(parsed).withColumnsRenamed({"file_id": "response_id", "path": "file_path"})


def read_raw_feed(files: DataFrame) -> DataFrame:
    """Raw feed records of all readable files: every field as text, blank ones kept, missing ones NULL."""
    return file_records(parsed_files(files)).select(
        "file_id", "record_pos", "prefecture_code", "request_year", "request_quarter", *RAW_FIELDS)


def unreadable_files(files: DataFrame) -> DataFrame:
    """Files whose body is no whole JSON object, to be fetched again."""
    return parsed_files(files).where(F.col("state") == UNREADABLE).select("file_id", "path", "landed_at")


def landed_texts(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """The response files below ``folder`` as rows: file_id, path, landed_at and body.

    A folder ``response_id=`` in the path gives the id, else a hash of the path; a folder
    ``landed_at=``, in microseconds since 1970, gives the arrival, else the time of the file.
    """
    path = F.col("_metadata.file_path")
    own_id, landed = (request_value(path, name).try_cast("long") for name in ("response_id", "landed_at"))
    return reader.option("recursiveFileLookup", True).text(folder, wholetext=True).select(
        F.coalesce(own_id, F.xxhash64(path)).alias("file_id"), path.alias("path"),
        F.coalesce(F.timestamp_micros(landed), F.col("_metadata.file_modification_time")).alias("landed_at"), F.col("value").alias("body"))
