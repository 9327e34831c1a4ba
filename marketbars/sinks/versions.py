"""Stored tables that change without rewriting what stays.

A table is a set of ordinary Parquet folders: ``base=3/change=0`` holds the third
whole table, ``base=3/change=1`` what was added to it or changed in it first, and
so on. Spark marks a folder with ``_SUCCESS`` once all its files are in place.
Only marked folders count, so a reader never sees half a write, and a stopped
write leaves the table as it was. Folders before the newest base are no longer
read and may be deleted when no running query uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F


class VersionedTable:
    """One table under ``path``, with one writer at a time.

    With ``keys``, a change replaces all earlier rows of the keys that occur in it
    (a key may have many rows). Without, its rows are added. With ``since``, a column
    next to keys, a change replaces a key's earlier rows only from the smallest value
    that it holds for the key; a null there stands before all values.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str] | None = None, since: str | None = None):
        self.spark, self.path, self.keys, self.since = spark, path.rstrip("/"), keys or [], since
        self._schemas = {}  # of the bases read so far, so that Spark needs no job to find them out

    def _folders(self, pattern: str) -> list[tuple[int, int]]:
        """(base, change) of the folders that match, oldest first."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/base=*/change=*{pattern}")
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().toString().split("/base=")[-1].split("/") for s in files.globStatus(path) or []]
        return sorted((int(base), int(change.split("=")[1])) for base, change, *_ in names)

    def exists(self) -> bool:
        return bool(self._folders("/_SUCCESS"))

    def read(self) -> DataFrame | None:
        """The current rows; None where nothing is stored."""
        complete = self._folders("/_SUCCESS")
        if not complete:
            return None
        base = complete[-1][0]
        folders = [f"{self.path}/base={b}/change={c}" for b, c in complete if b == base]
        if base not in self._schemas:
            self._schemas[base] = self.spark.read.parquet(folders[0]).schema
        reader = self.spark.read.schema(self._schemas[base])
        if len(folders) == 1:
            return reader.parquet(*folders)
        rows = reader.option("basePath", f"{self.path}/base={base}").parquet(*folders)
        if self.since:
            rows = self._not_replaced(rows)
        elif self.keys:
            newest = rows.groupBy(*self.keys).agg(F.max("change").alias("change"))
            rows = rows.join(newest, [*self.keys, "change"], "left_semi")
        return rows.drop("change")

    def _not_replaced(self, rows: DataFrame) -> DataFrame:
        """The rows that lie before everything that later changes hold for their key."""
        starts = rows.groupBy(*self.keys, "change").agg(
            F.min(self.since).alias("first"), F.bool_or(F.col(self.since).isNull()).alias("whole"))
        later = Window.partitionBy(*self.keys).orderBy("change").rowsBetween(1, Window.unboundedFollowing)
        ends = starts.select(*self.keys, "change", F.min("first").over(later).alias("_end"),
                             F.bool_or("whole").over(later).alias("_gone")).where("_gone IS NOT NULL")
        # One short row for each changed key, so that the table's own rows don't move.
        rows = rows.join(F.broadcast(ends), [*self.keys, "change"], "left")
        kept = F.col("_gone").isNull() | (~F.col("_gone") & (F.col(self.since) < F.col("_end")))
        return rows.where(kept).drop("_end", "_gone")

    def replace(self, rows: DataFrame) -> None:
        """Store ``rows``, which may read this table, as the whole table."""
        started = self._folders("")
        self._write(rows, started[-1][0] + 1 if started else 1, 0)

    def change(self, rows: DataFrame) -> None:
        """Add ``rows``, or put them in place of what their keys had."""
        complete = self._folders("/_SUCCESS")
        if not complete:
            self.replace(rows)
            return
        base = complete[-1][0]
        self._write(rows, base, max(c for b, c in self._folders("") if b == base) + 1)

    def _write(self, rows: DataFrame, base: int, change: int) -> None:
        # A number that a stopped write has used is not used again, so nothing is overwritten.
        rows.write.parquet(f"{self.path}/base={base}/change={change}")
