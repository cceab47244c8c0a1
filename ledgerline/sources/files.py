"""Files of any store that Spark can reach, by name and size; their bytes stay where they are."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession


def open_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def empty_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """URIs of the zero-byte files under ``folder`` whose names end in ``suffix``."""
    store, path = open_path(spark, folder)
    listing = store.listFiles(path, True)
    found = []
    while listing.hasNext():
        file = listing.next()
        if file.getLen() == 0 and file.getPath().getName().endswith(suffix):
            found.append(file.getPath().toUri().toString())
    return found
