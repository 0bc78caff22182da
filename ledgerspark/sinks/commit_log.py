"""Table versions that several jobs can publish at the same time.

A table folder has a log: one small JSON document per version, which says what
the version consists of (folders of data files, and what is known about them).
A job writes its data to new folders first and then publishes a version that
names them.  A version's document appears whole or not at all, and only one job
can publish a given number; the others read what was published meanwhile and
try the next number.  So no save is lost, none is half visible, unchanged data is
never copied, and every earlier version stays readable.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

_DOCUMENT = re.compile(r"^(\d{12})\.json$")


def _files(spark: SparkSession, path: str):
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def _document(table_dir: str, version: int) -> str:
    return os.path.join(table_dir, "_versions", f"{version:012d}.json")


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    """The numbers of all published versions, in order."""
    _, files, folder = _files(spark, os.path.join(table_dir, "_versions"))
    if not files.exists(folder):
        return []
    names = (status.getPath().getName() for status in files.listStatus(folder))
    return sorted(int(found.group(1)) for name in names if (found := _DOCUMENT.match(name)))


def read_version(spark: SparkSession, table_dir: str, version: int | None = None) -> tuple[int, dict]:
    """(number, content) of a version, by default the latest; an unpublished table is version 0 and empty."""
    if version is None:
        version = max(versions(spark, table_dir), default=0)
    if version == 0:
        return 0, {}
    jvm, files, path = _files(spark, _document(table_dir, version))
    stream = files.open(path)
    try:
        return version, json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _create(spark: SparkSession, path: str, text: str) -> bool:
    """Write a document that nobody has written yet; False if somebody was faster."""
    draft = os.path.join(os.path.dirname(path), f".{uuid.uuid4().hex}.draft")
    jvm, files, source = _files(spark, draft)
    stream = files.create(source, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    target = jvm.org.apache.hadoop.fs.Path(path)
    try:
        if files.getScheme() == "file":
            # A local rename would replace the other job's document; a link never does.
            os.link(source.toUri().getPath(), target.toUri().getPath())
        else:
            options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(
                source.toUri(), spark._jsc.hadoopConfiguration()).rename(source, target, options)
    except Exception:
        if files.exists(target):
            return False
        raise
    finally:
        files.delete(source, False)
    return True


def publish(spark: SparkSession, table_dir: str, change: Callable[[dict], dict]) -> int:
    """Publish the version that ``change`` makes of the latest one; returns its number.

    If another job publishes first, ``change`` is applied again to its version.
    """
    while True:
        version, content = read_version(spark, table_dir)
        if _create(spark, _document(table_dir, version + 1), json.dumps(change(content))):
            return version + 1
