"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system.

None of these functions delete or overwrite data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a directory's files and subdirectories."""
    fs, hadoop_path = _resolve(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def size(spark: SparkSession, path: str) -> int | None:
    """The length of a file in bytes; ``None`` if the path is a folder or does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names that match a glob. Each match costs a JVM round trip, so use a selective pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path)]


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob."""
    fs, hadoop_path = _resolve(spark, pattern)
    return len(fs.globStatus(hadoop_path))


def glob_excluding_prefix(prefix: str) -> str:
    """Build a glob that excludes names starting with ``prefix`` and hidden files (leading ``_`` or ``.``)."""
    mismatch_patterns = [f"{prefix[:i]}[^{prefix[i]}]*" for i in range(1, len(prefix))]
    partial_prefixes = [prefix[:i] for i in range(1, len(prefix))]
    return (
        "{"
        + ",".join([f"[^{prefix[0]}_.]*", *mismatch_patterns, *partial_prefixes])
        + "}"
    )


def listed_paths(scan: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of a scan, parallelizing its file listing without leaving the JVM."""
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    paths = spark._jsc.sc().parallelize(
        input_files, spark.sparkContext.defaultParallelism, string_encoder.clsTag()
    )
    dataset = spark._jsparkSession.createDataset(paths, string_encoder)
    return DataFrame(dataset.toDF(), spark).toDF("path")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    staging_path = f"{path}.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, staging_path, path)


def publish(spark: SparkSession, draft: str, target: str) -> None:
    """Rename a staged file or directory to ``target``, which must not already exist."""
    fs, hadoop_path = _resolve(spark, target)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(_resolve(spark, draft)[1], hadoop_path):
        raise FileExistsError(f"{target} was taken by another run")
