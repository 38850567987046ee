"""The raw landing folder as a table of files.

Reads every file under a folder, recursively, into rows of
``(path, content, modified_at)`` with paths relative to the folder: the same
shape as a stored ``raw_files`` table, so the inventory, validation and
manifest checks work on either. Spark's ``binaryFile`` source reads file
bytes on the executors; it skips empty files, which are added back from the
file index's own listing (paths only), and it skips hidden names (starting
with '.' or '_'), which the reports leave out anyway.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F

FILES_SCHEMA = "path string, content binary, modified_at timestamp_ntz"


def _root_path(spark: SparkSession, folder: str) -> str:
    """The folder's path component, without scheme or authority."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().getPath().rstrip("/")


def _relative(path: str, root: str) -> str:
    return path[path.find(root) + len(root) + 1:]


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Files under ``folder`` with relative paths, bytes and modification time."""
    root = _root_path(spark, folder)
    scan = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    relative = F.expr(f"substring(path, instr(path, '{root}') + {len(root) + 1})")
    files = scan.select(relative.alias("path"), "content",
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))
    listed = {_relative(unquote(p), root) for p in scan.inputFiles()}
    read = {r[0] for r in files.select("path").collect()}
    empty = sorted(listed - read)
    if not empty:
        return files
    extra = spark.createDataFrame([(p, bytearray(), None) for p in empty], FILES_SCHEMA)
    return files.unionByName(extra)


def read_json_documents(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """Landed documents of one folder (not its subfolders): one row per file whose name matches
    ``pattern``, with a row id, the file name and the whole text, ready for the flatteners."""
    docs = spark.read.text(folder, wholetext=True, pathGlobFilter=pattern)
    return docs.select(F.monotonically_increasing_id().alias("doc_id"),
                       F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("payload"))
