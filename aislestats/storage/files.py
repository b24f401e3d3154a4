"""File utilities built on the Hadoop FileSystem API, for any path that Spark can resolve."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def unique_name(prefix: str) -> str:
    """Generate a file or folder name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder. The path must exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as source:
        return bytes(source.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically."""
    with atomic_file(spark, path) as output:
        output.write(text.encode())


def copy_bytes(
    spark: SparkSession, path: str, output: JavaObject, num_bytes: int
) -> None:
    """Stream the first ``num_bytes`` bytes of a file into ``output``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as source:
        _get_jvm_class(spark, "org.apache.commons.io.IOUtils").copyLarge(
            source, output, 0, num_bytes
        )


@contextmanager
def atomic_file(spark: SparkSession, path: str) -> Iterator[JavaObject]:
    """Yield an output stream to a temporary file that replaces ``path`` on success."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, join(path.rpartition("/")[0], unique_name(".draft"))
    )
    try:
        with closing(fs.create(temp_path, False)) as output:
            yield output
        rename_enum = _get_jvm_class(spark, "org.apache.hadoop.fs.Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = _get_jvm_class(spark, "org.apache.hadoop.fs.FileContext")
        context.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, hadoop_path, options
        )
    finally:
        fs.delete(temp_path, False)


def application_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder under ``parent`` that is deleted when the application exits."""
    folder = join(parent, unique_name("scratch"))
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a folder under ``parent`` that is deleted when the context exits."""
    folder = join(parent, unique_name("scratch"))
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def _get_jvm_class(spark: SparkSession, class_name: str) -> JavaObject:
    return getattr(spark.sparkContext._jvm, class_name)
