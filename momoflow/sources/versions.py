"""Tables that a series of batches keeps up to date, in folders that are never changed once complete.

``write_version`` replaces a whole table: each batch writes a version of its own beside the
older ones.  ``add_part`` lets a table grow: each batch writes only its rows, and parts are
merged at intervals.  A stop at any moment leaves the newest complete state readable, and a
repeated batch starts again from the state before its own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

#: So many parts are merged into one.
PARTS_MERGED = 8


def _path(spark: SparkSession, path: str):
    """File system and Hadoop path of ``path``."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def _complete(spark: SparkSession, folder: str, prefix: str) -> list[tuple[int, ...]]:
    """The numbers in the names of the complete sub-folders ``<prefix><n>-<n>...``, in order."""
    fs, path = _path(spark, folder)
    names = [entry.getPath().getName() for entry in fs.listStatus(path)] if fs.exists(path) else []
    found = sorted(tuple(map(int, name.removeprefix(prefix).split("-"))) for name in names if name.startswith(prefix))
    return [n for n in found if fs.exists(_path(spark, f"{folder}/{prefix}{'-'.join(map(str, n))}/_SUCCESS")[1])]


@dataclass
class OwnFolders:
    """The folders one run of a job has written, so that it can remove those it has replaced.

    Until the next batch starts, a batch may have to be repeated from what it replaced.
    Folders of earlier runs are left alone.
    """

    spark: SparkSession
    written: set[str] = field(default_factory=set)
    replaced: dict[int, list[str]] = field(default_factory=dict)

    def replace(self, folders: list[str], batch: int) -> None:
        self.replaced.setdefault(batch, []).extend(folder for folder in folders if folder in self.written)

    def start(self, batch: int) -> None:
        for older in [n for n in self.replaced if n < batch]:
            for folder in self.replaced.pop(older):
                fs, path = _path(self.spark, folder)
                fs.delete(path, True)


def newest_version(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    """Path of the newest complete version in ``folder``, or of the newest one
    older than batch ``before``; None when there is none."""
    found = [n for n, in _complete(spark, folder, "lot-") if before is None or n < before]
    return f"{folder}/lot-{found[-1]}" if found else None


def write_version(table: DataFrame, folder: str, batch: int, own: OwnFolders | None = None) -> None:
    """Write ``table`` as the version of ``batch``, replacing an earlier attempt."""
    if own:
        older = newest_version(table.sparkSession, folder, before=batch)
        own.replace([older] if older else [], batch)
        own.written.add(f"{folder}/lot-{batch}")
    table.write.mode("overwrite").parquet(f"{folder}/lot-{batch}")


def parts(spark: SparkSession, folder: str, before: int | None = None) -> list[tuple[int, int]]:
    """(first batch, last batch) of the parts that make up a growing table, in order.

    Parts that a complete merged one covers are left out.
    """
    found = [part for part in _complete(spark, folder, "part-") if before is None or part[1] < before]
    return [(a, b) for a, b in found if not any(first <= a and b <= last and (first, last) != (a, b) for first, last in found)]


def part_path(folder: str, part: tuple[int, int]) -> str:
    return f"{folder}/part-{part[0]}-{part[1]}"


def read_parts(spark: SparkSession, folder: str) -> DataFrame:
    """All rows added to a growing table so far."""
    return spark.read.parquet(*[part_path(folder, part) for part in parts(spark, folder)])


def add_part(rows: DataFrame, folder: str, batch: int, merged: Callable[[DataFrame], DataFrame], own: OwnFolders | None = None) -> None:
    """Add the rows of ``batch`` to a growing table; a repeated batch replaces its own.

    The last ``PARTS_MERGED`` parts are made one by ``merged`` when the largest is no larger
    than the others together.  A row that is written again thus lies in a part at least about
    twice as large each time, so a large table isn't rewritten for small batches.  Only the
    newest batch can be repeated.
    """
    spark = rows.sparkSession
    own = own or OwnFolders(spark)
    last = [*parts(spark, folder, before=batch), (batch, batch)]

    def write(table: DataFrame) -> None:
        table.write.mode("overwrite").parquet(part_path(folder, last[-1]))
        own.written.add(part_path(folder, last[-1]))

    write(rows)
    while len(last) >= PARTS_MERGED:
        paths = [part_path(folder, part) for part in last[-PARTS_MERGED:]]
        sizes = [fs.getContentSummary(path).getLength() for fs, path in (_path(spark, name) for name in paths)]
        if 2 * max(sizes) > sum(sizes):
            break
        last[-PARTS_MERGED:] = [(last[-PARTS_MERGED][0], batch)]
        write(merged(spark.read.parquet(*paths)))
        own.replace(paths, batch)
