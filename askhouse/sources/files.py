"""Lightweight metadata operations on any Hadoop-compatible file system."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def limit_listing_tasks(spark: SparkSession) -> SparkSession:
    """Cap file listing parallelism at two tasks per core, unless it is already configured.

    By default Spark starts one task per file or directory, up to 10,000, and each task result is
    many times the size of the entry it lists. The setting is not restored, because streaming
    queries list their input directory repeatedly. Returns the session.
    """
    if spark.conf.get(_LISTING_TASKS, None) is None:
        spark.conf.set(_LISTING_TASKS, 2 * spark.sparkContext.defaultParallelism)
    return spark


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None if the path is in HDFS or an object store."""
    fs, hadoop_path = locate(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or [] if it doesn't exist."""
    fs, hadoop_path = locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, directory: str) -> int:
    fs, hadoop_path = locate(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it.

    Raises FileExistsError if the path already exists.
    """
    directory, _, name = path.rpartition("/")
    temp_path = f"{directory}/.{name}.{uuid4().hex}"
    fs, temp_hadoop_path = locate(spark, temp_path)
    stream = fs.create(temp_hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raises FileExistsError if the target already exists."""
    fs, source_path = locate(spark, source)
    _, target_path = locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.exists(target_path) and fs.rename(source_path, target_path):
        return
    if fs.exists(target_path):
        raise FileExistsError(target)
    raise OSError(f"Cannot move {source} to {target}")


def listing_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file under the path is added, removed or modified.

    Uses only paths, sizes and modification times; file contents are not read.
    """
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return "-".join(
        map(str, listing.agg(F.count("*"), F.sum("length"), digest).first())
    )
