"""Helpers around the Hadoop FileSystem API, which resolve the file system from each path."""

import hashlib
import re
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> None:
    """Fail fast if an input path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input does not exist: {path}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a directory. A file yields its own name, and a missing path an empty list."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def literal(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether a glob pattern matches anything in a directory."""
    filesystem, hadoop_path = _resolve_path(spark, f"{literal(folder)}/{pattern}")
    return bool(filesystem.globStatus(hadoop_path))


def file_size(spark: SparkSession, path: str) -> int:
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).getLen()


def fingerprint(spark: SparkSession, uris: Iterable[str]) -> str:
    """Hash the files' URIs, sizes and modification times to detect added, removed or modified files."""
    digest = hashlib.sha256()
    for uri in sorted(uris):
        filesystem, hadoop_path = _resolve_path(spark, unquote(uri))
        status = filesystem.getFileStatus(hadoop_path)
        digest.update(
            f"{uri} {status.getLen()} {status.getModificationTime()}\n".encode()
        )
    return digest.hexdigest()[:16]


def change_suffixes(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Rename the files in a newly written directory so that their extension matches their actual format."""
    for name in list_names(spark, folder):
        if name.endswith(old):
            filesystem, source = _resolve_path(spark, f"{folder}/{name}")
            if not filesystem.rename(
                source,
                _resolve_path(spark, f"{folder}/{name.removesuffix(old)}{new}")[1],
            ):
                raise OSError(f"Could not rename {folder}/{name}")


def glob_relative_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern in a directory, relative to that directory."""
    filesystem, hadoop_path = _resolve_path(spark, f"{literal(folder)}/{pattern}")
    paths = (
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    )
    return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]


def glob_in_subdirs(
    spark: SparkSession, folder: str, pattern: str
) -> list[tuple[str, str]]:
    """Return ``(subdir, name)`` for each glob match in the immediate subdirectories of ``folder``."""
    return [
        tuple(path.split("/"))
        for path in glob_relative_paths(spark, folder, f"*/{pattern}")
    ]


def make_directory(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def read_bytes(
    spark: SparkSession, path: str, limit: int | None = None, start: int = 0
) -> bytes:
    """Read a small file, or a short byte range of a large one."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        stream.seek(start)
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )
    finally:
        stream.close()


def set_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file via a temporary file and a rename, so that readers never see partial content."""
    if (path_exists := exists(spark, path)) and read_bytes(
        spark, path
    ) == text.encode():
        return
    filesystem, hadoop_path = _resolve_path(spark, path)
    if is_local := is_instance_of(
        spark.sparkContext._gateway, filesystem, "org.apache.hadoop.fs.LocalFileSystem"
    ):
        # Bypass checksums, since a sidecar checksum file cannot be renamed atomically with the data file.
        filesystem = filesystem.getRawFileSystem()
    temp_path = hadoop_path.suffix(f".draft-{uuid.uuid4().hex[:8]}")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if (path_exists and not is_local) or not filesystem.rename(temp_path, hadoop_path):
        _rename_overwrite(spark, filesystem, temp_path, hadoop_path)


def _rename_overwrite(spark: SparkSession, filesystem, source, target) -> None:
    """Rename over an existing file, which requires an explicit overwrite option on HDFS and object stores."""
    rename_enum = _hadoop_class(spark, "fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = _hadoop_class(spark, "fs.FileContext").getFileContext(
        filesystem.getUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(source, target, options)
