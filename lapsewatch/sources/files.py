"""File utilities built on the Hadoop FileSystem API, so they support any path that Spark can read."""

import re

from pyspark.sql import SparkSession

_INITIAL_READ_BYTES = 4 << 10


def _get_filesystem_and_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def escape_glob(path: str) -> str:
    """Escape wildcard characters in ``path`` for APIs that would treat it as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_subfolders(spark: SparkSession, directory: str) -> list[str]:
    """Return the subdirectory names, or an empty list if ``directory`` does not exist."""
    fs, pattern = _get_filesystem_and_path(spark, f"{escape_glob(directory)}/*")
    return [
        status.getPath().getName()
        for status in fs.globStatus(pattern) or ()
        if status.isDirectory()
    ]


def list_complete_subfolders(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of the subdirectories that contain a ``_SUCCESS`` marker."""
    fs, pattern = _get_filesystem_and_path(
        spark, f"{escape_glob(directory)}/*/_SUCCESS"
    )
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or ()
    ]


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the files at ``path``, which may be a file or directory. Skip hidden and empty files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    data_files = []
    for status in fs.listStatus(hadoop_path):
        entry_path = status.getPath().toString()
        if entry_path.rpartition("/")[2].startswith(("_", ".")):
            continue
        if status.isDirectory():
            data_files += list_data_files(spark, entry_path)
        elif status.getLen():
            data_files.append(entry_path)
    return data_files


def read_first_line(spark: SparkSession, path: str) -> tuple[bytes, bytes]:
    """Return a file's first line, of any length, and its line ending. Compression is inferred from the extension."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    codec_factory = (
        spark.sparkContext._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            fs.getConf()
        )
    )
    codec = codec_factory.getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        if codec is not None:
            stream = codec.createInputStream(stream)
        buffer = b""
        # A carriage return may be the start of a CRLF, so the next byte must be read too.
        while not re.search(rb"\n|\r.", buffer) and (
            chunk := stream.readNBytes(max(len(buffer), _INITIAL_READ_BYTES))
        ):
            buffer += chunk
        return re.match(rb"([^\r\n]*)(\r\n|\r|\n|)", buffer).groups()
    finally:
        stream.close()
