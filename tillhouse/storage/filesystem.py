"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not expose."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def read_head_bytes(spark: SparkSession, uri: str, length: int) -> bytes:
    """Read the first ``length`` bytes of a file, given its URI as listed by a scan.

    The content is decompressed if the file extension matches a compression codec.
    """
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(
        _get_java_class(spark, "java.net.URI")(uri)
    )
    codec = _get_java_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(hadoop_conf).getCodec(hadoop_path)
    with closing(hadoop_path.getFileSystem(hadoop_conf).open(hadoop_path)) as stream:
        return bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(length)
        )


def glob_paths(spark: SparkSession, pattern: str) -> set[str]:
    """Return the files and directories that match a glob pattern."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = filesystem.globStatus(hadoop_path)
    if not statuses:
        return set()
    # Concatenate the paths in the JVM to avoid one Py4J round trip per path.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return set(
        _get_java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
        .split("\n")
    )


def _get_java_class(spark: SparkSession, class_name: str):
    # Chained attribute access would trigger a classpath lookup for every segment of the name.
    return getattr(spark._jvm, class_name)
