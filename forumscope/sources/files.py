"""File operations using the Hadoop FileSystem API, to support any path Spark can read."""

from __future__ import annotations

import posixpath
import re
from contextlib import closing
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"

_SPARK_OUTPUT_PATTERN = re.compile(r"part-|\w+=|_|\.spark-staging-")


def join(folder: str, *names: str) -> str:
    return posixpath.join(folder, *names)


def sanitize_file_name(text: str) -> str:
    """Percent-encode text, such as a model id with slashes or colons, for use as a file name."""
    return quote(text, safe="")


def _get_file_system_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_committed(spark: SparkSession, output: str) -> bool:
    """Return whether a Spark write to ``output`` was committed, based on its success marker."""
    return exists(spark, join(output, SUCCESS_MARKER))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_file_system_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_input_files_within_limit(df: DataFrame, max_files: int) -> list[str]:
    """Return the input files of ``df``, or an empty list if there are more than ``max_files``."""
    # DataFrame.inputFiles would fetch the names one by one, even if there are millions.
    paths = df._jdf.inputFiles()
    return list(paths) if len(paths) <= max_files else []


def resolve_save_mode(spark: SparkSession, output: str, replace: bool) -> str:
    """Return the save mode for ``output``. Only previous Spark output can be overwritten."""
    if not replace:
        return "errorifexists"
    for name in list_names(spark, output):
        if not _SPARK_OUTPUT_PATTERN.match(name):
            raise FileExistsError(f"{output} is not replaced, because it holds {name}.")
    return "overwrite"


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file, by default an empty marker. Fails if the file already exists."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified URI. Fails if the path already exists."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def make_temporary_folder(spark: SparkSession, path: str) -> str:
    """Like :func:`make_folder`, but the folder is deleted when the application exits."""
    folder = make_folder(spark, path)
    file_system, hadoop_path = _get_file_system_and_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    return folder
