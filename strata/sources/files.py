"""Landed raw files and stored layer tables.

Raw feeds arrive as files under a landing folder. A file's path relative to that folder
is its lineage name and its arrival (modification) time is its ingestion time; both
come from Spark's hidden ``_metadata`` column, so no file is opened on the driver.
Layer tables are Parquet folders: bronze is appended to (new columns widen the schema),
silver and gold are rewritten.
"""
from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

LINEAGE_COLUMNS = ["_ingestion_timestamp", "_source_file", "_layer"]


#: Session settings for feeds of very many small files in very many folders.
SMALL_FILE_SETTINGS = {
    # The driver keeps the listing in any case. Listed by tasks, each file's entry is sent to it first, and again for each read.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1),
    # The places of a file's blocks would be most of its entry.
    "spark.sql.sources.ignoreDataLocality": "true",
    # By default a task gets 32 small files at most, so tasks would be as many as a thirtieth of the files.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
}


def expect_small_files(spark: SparkSession) -> None:
    """Let the session read feeds of very many small files with little traffic to the driver.

    For folders on a disk or a file system that lists quickly. Where each folder takes a slow request,
    as in object stores, Spark's own settings list many folders at once.
    """
    for name, value in SMALL_FILE_SETTINGS.items():
        spark.conf.set(name, value)


#: Session settings under which a task sorts or joins a small share of a table, however large the table is.
EVEN_SHARE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(16 * 1024 * 1024),
    # Small shares are merged again once their sizes are known.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
}


@contextmanager
def even_shares(spark: SparkSession) -> Iterator[None]:
    """Let what runs in the ``with`` block use more tasks for larger tables, not larger tasks."""
    before = {name: spark.conf.get(name, None) for name in EVEN_SHARE_SETTINGS}
    try:
        for name, value in EVEN_SHARE_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _since(modified: int | None) -> dict:
    """Reader options that skip files modified before a time in epoch seconds."""
    if modified is None:
        return {}
    after = dt.datetime.fromtimestamp(modified - 1, dt.timezone.utc)
    return {"modifiedAfter": after.strftime("%Y-%m-%dT%H:%M:%S"), "timeZone": "UTC"}


def list_files(spark: SparkSession, root: str, sub_path: str = "", glob: str = "*", since: int | None = None) -> DataFrame:
    """Files under ``root/sub_path`` (recursively), from ``since`` (epoch seconds) on: ``path``
    relative to ``root``, ``modified`` time and ``content``.

    The folder is listed once, by this call, however often the result is used. Contents are read
    only where ``content`` is.
    """
    base = root.rstrip("/") + "/"
    folder = base + sub_path.strip("/") if sub_path else root
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").options(**_since(since))
               .option("pathGlobFilter", glob).load(folder))
    return listing.select(_relative(F.col("path"), base).alias("path"),
                          F.col("modificationTime").alias("modified"), "content")


def landed_texts(files: DataFrame) -> DataFrame:
    """The contents of :func:`list_files` as text (column ``value``), with the lineage columns."""
    return files.select(F.col("content").cast("string").alias("value"), F.col("modified").alias("_ingestion_timestamp"),
                        F.col("path").alias("_source_file"), F.lit("bronze").alias("_layer"))


def _relative(path_col, base: str):
    """Path relative to ``base``, whatever URI scheme prefix the listing adds."""
    stripped = base.split(":", 1)[1] if base.startswith("file:") else base
    return F.regexp_extract(path_col, "^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?/*" + _escape(stripped.lstrip("/")) + "(.*)$", 1)


def _escape(s: str) -> str:
    return re.escape(s)


def read_landed_folder(spark: SparkSession, root: str, sub_path: str, glob: str, since: int | None,
                       source_format: str, options: dict | None = None, schema: StructType | None = None) -> DataFrame:
    """Read the landed files under ``sub_path`` that were modified from ``since`` (epoch
    seconds) on, with lineage: ingestion time (the file's arrival time), source file (its
    relative path) and layer ``bronze``."""
    base = root.rstrip("/")
    reader = (spark.read.format(source_format).options(**(options or {})).options(**_since(since))
              .option("recursiveFileLookup", "true").option("pathGlobFilter", glob))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{base}/{sub_path.strip('/')}").withColumns({
        "_ingestion_timestamp": F.col("_metadata.file_modification_time"),
        "_source_file": _relative(F.col("_metadata.file_path"), base + "/"),
        "_layer": F.lit("bronze"),
    })


#: Column for the fields of JSON records that have no column of their own.
OTHER_FIELDS = "other_fields"
# A JSON string, or a number outside of strings.
_STRING_OR_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+-]*+)'
# What every number in an array or object looks like with its surroundings; text in strings may look so too.
_MAYBE_NUMBER = r'[:\[,]\s*+-?[0-9][0-9.eE+-]*+\s*+[,\]}]'


def _numbers_as_text(text: Column) -> Column:
    """JSON text with each number in quotes, marked by a control character, so that no parser
    changes how it is written."""
    marked = F.regexp_replace(text, _STRING_OR_NUMBER, "$1\x01$2\x02")
    return F.replace(F.replace(F.replace(marked, F.lit("\x01\x02"), F.lit("")), F.lit("\x01"), F.lit('"\\u0001')), F.lit("\x02"), F.lit('"'))


def _as_written(value: Column) -> Column:
    """A value from such text: plain, or an object or array as JSON with its numbers restored."""
    restored = F.regexp_replace(F.regexp_replace(value, r'"\\u0001([^"]*)"', "$1"), "^\x01", "")
    return F.when(value.contains("\x01") | value.contains("\\u0001"), restored).otherwise(value)


def _more_than(fields: Column, names: Sequence[str]) -> Column:
    """Whether a map has other keys than ``names``, or one of them twice."""
    return F.size(fields) > sum((F.map_contains_key(fields, n).cast("int") for n in names), F.lit(0))


def json_records(files: DataFrame, known: StructType, multi_line: bool = True) -> DataFrame:
    """The records of JSON files read as text (column ``value``), beside the other columns.

    Each field of ``known`` becomes a column: text exactly as in the file, or an object's own
    fields as text. Names are told apart by case. All fields that aren't known are in the map
    OTHER_FIELDS, which is null if there are none; an object with unknown fields is there too,
    whole. A file holds an array of objects or one object; without ``multi_line``, each line
    holds one. A malformed text gives one row of NULLs.

    Most files have no numbers and most records no unknown fields, so what only these need is done
    only for them.
    """
    others = [c for c in files.columns if c != "value"]
    text, value, numbers = F.trim("value"), F.col("value"), F.col("__numbers")
    texts = files.withColumn("value", F.when(text.startswith("["), text).otherwise(F.concat(F.lit("["), text, F.lit("]"))))
    texts = texts.withColumn("__numbers", value.rlike(_MAYBE_NUMBER))
    texts = texts.withColumn("value", F.when(numbers, _numbers_as_text(value)).otherwise(value))
    parsed = F.from_json(value, ArrayType(MapType(StringType(), StringType())))
    rows = texts.select(F.explode(F.coalesce(parsed, F.array(F.lit(None).cast("map<string,string>")))).alias("fields"), "__numbers", *others)
    fields, columns = F.col("fields"), []
    whole = [f.name for f in known.fields if not isinstance(f.dataType, StructType)]
    inner = {f.name: F.col(f"__in_{f.name}") for f in known.fields if isinstance(f.dataType, StructType)}
    rows = rows.withColumns({f"__in_{n}": F.from_json(F.try_element_at(fields, F.lit(n)), MapType(StringType(), StringType())) for n in inner})

    def field(of: Column, name: str) -> Column:
        found = F.try_element_at(of, F.lit(name))
        return F.when(numbers, _as_written(found)).otherwise(found)

    more = _more_than(fields, known.names)
    for f in known.fields:
        if f.name in inner:
            of = inner[f.name]
            columns.append(F.when(of.isNotNull(), F.struct(*[field(of, n).alias(n) for n in f.dataType.names])).alias(f.name))
            # An object that can't be read as one is unknown too.
            more = more | (F.map_contains_key(fields, f.name) & F.coalesce(_more_than(of, f.dataType.names), F.lit(True)))
        else:
            columns.append(field(fields, f.name).alias(f.name))

    def unknown(k: Column, v: Column) -> Column:
        out = ~k.isin(whole) if whole else F.lit(True)
        for f in known.fields:
            if f.name in inner:
                complete = F.coalesce(F.size(F.array_except(F.map_keys(inner[f.name]), F.array(*map(F.lit, f.dataType.names)))) == 0, v.isNull())
                out = out & ~((k == f.name) & complete)
        return out

    rest = F.transform_values(F.map_filter(fields, unknown), lambda k, v: _as_written(v))
    rows = rows.select(*columns, F.when(more, rest).alias(OTHER_FIELDS), *others)
    return rows.withColumn(OTHER_FIELDS, F.when(F.size(OTHER_FIELDS) > 0, F.col(OTHER_FIELDS)))


def text_schema(columns: Sequence[str]) -> StructType:
    """All columns as nullable text, so raw values are kept exactly as delivered."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def csv_options(header: bool = True) -> dict:
    """CSV read options that keep text as written: no trimming, empty field is NULL,
    quoted fields may span lines and double the quotes inside them."""
    return {"header": str(header).lower(), "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "mode": "PERMISSIVE",
            "encoding": "UTF-8", "quote": '"', "escape": '"'}


def json_options(multi_line: bool = True) -> dict:
    """JSON read options: one top-level array (or object) per file when ``multi_line``."""
    return {"multiLine": str(multi_line).lower(), "mode": "PERMISSIVE", "encoding": "UTF-8"}


def read_table(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """A stored layer table. With ``merge_schema`` the schemas of appended batches are
    merged (older rows read new columns as NULL); tables with a fixed schema skip the
    footer scan that merging needs."""
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path`` (its folder lists files)."""
    try:
        spark.read.parquet(path)
        return True
    except Exception as e:  # a missing or empty folder is the only expected failure
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e) or "does not exist" in str(e):
            return False
        raise


def check_widening(existing: StructType, incoming: StructType) -> None:
    """Reject an append whose columns change type; new columns are fine."""
    have = {f.name: f.dataType for f in existing.fields}
    clashes = [f"{f.name}: {have[f.name].simpleString()} -> {f.dataType.simpleString()}"
               for f in incoming.fields if f.name in have and have[f.name] != f.dataType
               and not _struct_widens(have[f.name], f.dataType)]
    if clashes:
        raise ValueError(f"Schema conflict on append: {clashes}")


def _struct_widens(old, new) -> bool:
    if not (isinstance(old, StructType) and isinstance(new, StructType)):
        return False
    try:
        check_widening(old, new)
        return True
    except ValueError:
        return False


def append_table(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to the Parquet table at ``path`` (created on first write); a batch
    with new columns widens the table, a batch changing a column's type is rejected."""
    if table_exists(spark, path):
        check_widening(read_table(spark, path, merge_schema=True).schema, df.schema)
    if partition_by:
        # Few files per table partition; adaptive execution splits large partitions.
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), only_partitions: bool = False,
                    as_stored: bool = False) -> int:
    """Write ``df`` as the whole table at ``path``; returns its rows, counted as they are written.

    With ``partition_by``, rows are first shuffled by the partition columns so each table
    partition gets few files. ``only_partitions`` replaces just the partitions that ``df`` has
    rows for and leaves the files of all others alone. ``as_stored`` saves the shuffle for rows that come
    straight from a table with the same partitions, whose files hold one partition each.
    """
    counted = Observation()
    if partition_by and not as_stored:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic" if only_partitions else "static")
    writer.parquet(path)
    return counted.get["rows"]
