"""Shared storage locations and versioned table publishing.

Work files live under the cluster's shared checkpoint folder, named by the
session setting ``spark.checkpoint.dir``; nothing is written to a
machine-local temporary folder.

A stored table is a folder of numbered versions (``v=00000001`` ...), each
holding one or more named tables. A version counts once its ``_COMMITTED``
marker exists, which is created after every table of the version is fully
written, and readers take the newest committed version. Replacing a table
therefore never exposes a mix of old
and new files, and a writer that stops half way leaves an uncommitted folder
that readers ignore. Nothing is deleted or overwritten: every write goes to a
folder no earlier run used, and old versions stay until an operator prunes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "v="


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tessera-{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared path and read back: later steps neither repeat nor lose its work."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filesystem(spark: SparkSession, path: str):
    """(Hadoop FileSystem, Path) for ``path``, for listing and markers on any cluster store."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


_COMMIT_MARKER = "_COMMITTED"


def _versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """(number, committed) of every version folder under ``root``."""
    fs, p = filesystem(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX):
            try:
                number = int(name[len(_VERSION_PREFIX):])
            except ValueError:
                continue
            committed = bool(fs.exists(status.getPath().suffix("/" + _COMMIT_MARKER)))
            out.append((number, committed))
    return sorted(out)


def current_version(spark: SparkSession, root: str) -> int | None:
    """Number of the newest committed version of the table at ``root``."""
    committed = [n for n, ok in _versions(spark, root) if ok]
    return committed[-1] if committed else None


def version_path(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/{_VERSION_PREFIX}{number:08d}"


def read_table(spark: SparkSession, root: str, name: str = "data", schema: str | None = None) -> DataFrame | None:
    """Table ``name`` of the newest committed version at ``root``, or None if there is none."""
    number = current_version(spark, root)
    if number is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{version_path(root, number)}/{name}")


def _next_version(spark: SparkSession, root: str) -> int:
    """A version number no folder under ``root`` uses yet, committed or not."""
    return max((n for n, _ in _versions(spark, root)), default=0) + 1


def _commit(spark: SparkSession, folder: str) -> None:
    fs, p = filesystem(spark, f"{folder}/{_COMMIT_MARKER}")
    fs.create(p, False).close()


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> int:
    """Write ``tables`` together as the next version at ``root`` and return its number.

    Each table is written by its own Spark job into a folder no earlier run
    used; the version becomes visible only when the commit marker is created
    after the last of them. A run that stops earlier leaves an uncommitted
    folder that readers skip; nothing is ever deleted or overwritten.
    """
    number = _next_version(spark, root)
    base = version_path(root, number)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{base}/{name}")
    _commit(spark, base)
    return number


def publish_table(spark: SparkSession, df: DataFrame, root: str, name: str = "data") -> int:
    """Write one table as the next version at ``root``; see :func:`publish_tables`."""
    return publish_tables(spark, {name: df}, root)


def publish_text(spark: SparkSession, lines: DataFrame, root: str) -> str:
    """Write a one-column DataFrame of text lines as the next committed version at ``root``.

    This is how a job replaces earlier text output without deleting it:
    readers take :func:`current_text_path`. Returns the folder written.
    """
    number = _next_version(spark, root)
    base = version_path(root, number)
    lines.write.mode("errorifexists").text(f"{base}/text")
    _commit(spark, base)
    return f"{base}/text"


def current_text_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed text output under ``root``."""
    number = current_version(spark, root)
    return None if number is None else f"{version_path(root, number)}/text"
