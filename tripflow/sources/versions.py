"""Versions of a stored table, so that replacing it is one step for readers.

Each replacement writes a whole new folder below ``_versions`` and then publishes it by
creating one empty file in it. Readers follow the newest published version; until then they
see the old rows. A table that was never replaced has its rows in its own folder. Older
versions stay for readers that still use them; delete their folders when no one does.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

VERSIONS = "_versions"
PUBLISHED = "_published"


def file_system(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as it names it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def newest_version(spark: SparkSession, path: str) -> str | None:
    """Name of the newest published version, if there is any."""
    fs, pattern = file_system(spark, f"{path.rstrip('/')}/{VERSIONS}/*/{PUBLISHED}")
    return max((s.getPath().getParent().getName() for s in fs.globStatus(pattern) or []), default=None)


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder that holds the table's rows now."""
    newest = newest_version(spark, path)
    return f"{path.rstrip('/')}/{VERSIONS}/{newest}" if newest else path


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """A folder for the table's next version, published when the block ends.

    If the block fails, the folder is removed and the table stays as it was.
    """
    number = int((newest_version(spark, path) or "0").split("-")[0]) + 1
    folder = f"{path.rstrip('/')}/{VERSIONS}/{number:08d}-{uuid.uuid4().hex[:8]}"
    try:
        yield folder
        fs, mark = file_system(spark, f"{folder}/{PUBLISHED}")
        fs.create(mark, False).close()
    except BaseException:
        fs, own = file_system(spark, folder)
        fs.delete(own, True)
        raise
