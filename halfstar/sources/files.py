"""File utilities for any file system that Spark can access: HDFS, an object store or a local disk."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = locate(spark, path)
    return file_system.isFile(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = locate(spark, path)
    file_system.mkdirs(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def fingerprint(spark: SparkSession, *patterns: str) -> int | None:
    """Return a hash that changes when an input file is added, removed or rewritten. Only file metadata is read."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(patterns))
    )
    return files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def iter_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the names matching a glob pattern in descending order, fetching each lazily from the JVM."""
    file_system, hadoop_path = locate(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or []
    return (
        matches[index].getPath().getName() for index in reversed(range(len(matches)))
    )


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a new file. Fails if the file already exists."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
