"""Folders on the cluster's storage: look for them, move them, and remove what this run made.

Nothing that an earlier run, another program or a person put somewhere is ever
removed, whatever path is given: ``remove`` only takes folders that were made
under a path reported to ``made_here`` since the program started.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_MADE: set[str] = set()


def made_here(path: str) -> str:
    """Note that this run makes ``path``, which must be new; returns it."""
    _MADE.add(path.rstrip("/"))
    return path


def _at(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    files, place = _at(spark, path)
    return files.exists(place)


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files at or under ``path``."""
    files, place = _at(spark, path)
    return files.getContentSummary(place).getLength()


def mounted(spark: SparkSession, path: str) -> str | None:
    """``path`` for local file calls where it lies on a folder that every machine mounts,
    none where only Spark's own readers and writers reach it."""
    files, place = _at(spark, path)
    return place.toUri().getPath() if files.getUri().getScheme() == "file" else None


def make_folder(spark: SparkSession, path: str) -> None:
    """A new folder; ``path`` must not exist."""
    files, place = _at(spark, path)
    if files.exists(place):
        raise FileExistsError(path)
    files.mkdirs(place)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly under ``path``, by name; none where it doesn't exist."""
    files, place = _at(spark, path)
    if not files.exists(place):
        return []
    names = [f.getPath().getName() for f in files.listStatus(place) if f.isDirectory()]
    return [f"{path.rstrip('/')}/{name}" for name in sorted(names)]


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under ``path`` that hold rows; none where it doesn't exist."""
    files, place = _at(spark, path)
    if not files.exists(place):
        return []
    names = [f.getPath().getName() for f in files.listStatus(place) if f.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; ``target`` must not exist."""
    files, place = _at(spark, target)
    if files.exists(place):
        raise FileExistsError(target)
    files.mkdirs(place.getParent())
    if not files.rename(_at(spark, source)[1], place):
        raise OSError(f"could not move {source} to {target}")


def put_marker(spark: SparkSession, path: str) -> None:
    """An empty file."""
    files, place = _at(spark, path)
    files.create(place, False).close()


def remove(spark: SparkSession, path: str) -> bool:
    """Remove a folder if this run made it; returns whether it is gone."""
    path = path.rstrip("/")
    if not exists(spark, path):
        return True
    if not any(path == made or path.startswith(f"{made}/") for made in _MADE):
        return False
    files, place = _at(spark, path)
    return files.delete(place, True)
