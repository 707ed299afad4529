"""The stored tables: day-partitioned snapshots and logs, versioned catalogs, published copies.

A store is a folder on any Hadoop-compatible file system. Snapshot and log
tables are Parquet partitioned by their date column, so replacing a day
rewrites only that partition and readers filtering on a date prune the rest.
Tables that are rewritten whole (catalogs, repaired logs, the run log) get a
new version folder per write; a version counts once Spark's committer has
written its ``_SUCCESS`` marker, so readers never see a half-written one.

A store may have a ``seed``: a read-only folder of the same tables, read
wherever the store has not written its own copy yet.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snapshift import schemas
from snapshift.sources.tables import check_day, read_table

PIECES = "table_name string, day string, state string, folder string"
VERSIONED = ("known_playlists", "known_songs", "grab_runs", "stream_progress", "snapshot_history", "past_snapshots")


class FileSystem:
    """The few Hadoop file-system calls a store needs, through the session's own configuration."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._path(p)))

    def children(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._path(p))]


class Store:
    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed
        self.fs = FileSystem(spark, self.root)

    # Layout.

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def partition_dir(self, name: str, day: dt.date) -> str:
        return f"{self.table_dir(name)}/{schemas.PARTITION_COLUMN[name]}={check_day(day).isoformat()}"

    def versions(self, name: str) -> list[int]:
        """Complete versions of a whole-table write, oldest first."""
        out = []
        for child in self.fs.children(self.table_dir(name)):
            if child.startswith("v=") and self.fs.exists(f"{self.table_dir(name)}/{child}/_SUCCESS"):
                out.append(int(child[2:]))
        return sorted(out)

    def own_days(self, name: str) -> list[dt.date]:
        """Days of a partitioned table that the store has written itself (empty days included)."""
        prefix = schemas.PARTITION_COLUMN[name] + "="
        return sorted(dt.date.fromisoformat(c[len(prefix):])
                      for c in self.fs.children(self.table_dir(name)) if c.startswith(prefix))

    def has_own(self, name: str) -> bool:
        if name in VERSIONED:
            return bool(self.versions(name))
        return bool(self.own_days(name))

    # Reads.

    def read(self, name: str, day: dt.date | None = None) -> DataFrame:
        """The table with its declared schema.

        A whole-table (versioned) table reads its newest complete version, else
        the seed's. A day-partitioned table overlays the seed day by day: the
        days the store has written come from the store, every other day from
        the seed. Replacing a day therefore never copies the rest of the
        history, and a day cleared in the store stays empty.
        """
        schema = schemas.TABLES[name]
        if name in VERSIONED:
            if self.has_own(name):
                path = f"{self.table_dir(name)}/v={self.versions(name)[-1]}"
                return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
            return self._seed(name, None)
        col = schemas.PARTITION_COLUMN[name]
        own = self.own_days(name)
        if day is not None:
            day = check_day(day)
            if day not in own:
                return self._seed(name, day)
        seed = self._seed(name, day)
        if not own:
            return seed
        mine = self.spark.read.schema(schema).parquet(self.table_dir(name)).select(*schema.fieldNames())
        if day is not None:
            mine = mine.where(F.col(col) == F.lit(day))
        return seed.where(~F.col(col).isin(own)).unionByName(mine)

    def _seed(self, name: str, day: dt.date | None) -> DataFrame:
        if self.seed is None:
            return self.spark.createDataFrame([], schemas.TABLES[name])
        return read_table(self.spark, self.seed, name, day)

    # Writes.

    def replace_day(self, name: str, rows: DataFrame, day: dt.date) -> None:
        """Make ``rows`` the whole content of ``day``; other days are untouched.

        The partition folder is overwritten directly (a static partition
        overwrite), so an empty ``rows`` still clears the day, which a dynamic
        overwrite would not do.
        """
        col = schemas.PARTITION_COLUMN[name]
        cols = [c for c in schemas.TABLES[name].fieldNames() if c != col]
        rows.select(*cols).write.mode("overwrite").parquet(self.partition_dir(name, day))

    def replace_days(self, name: str, rows: DataFrame, days, reads_table: bool = True) -> None:
        """Replace several days in one job: days without rows end empty.

        Rows that read the table being replaced are first staged in the store. Others are
        written once; say so with ``reads_table``. Either way the target is written with a
        dynamic partition overwrite, each day's rows together in files of a useful size, and
        the days that got no rows are then cleared one by one.
        """
        col = schemas.PARTITION_COLUMN[name]
        days = sorted(check_day(d) for d in days)
        rows = rows.where(F.col(col).isin(days)).select(*schemas.TABLES[name].fieldNames())
        if reads_table:
            rows = self.staged(rows)
        written = Observation()
        (rows.hint("rebalance", col).observe(written, F.collect_set(col).alias("days"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(col).parquet(self.table_dir(name)))
        for d in sorted(set(days) - set(written.get["days"] or [])):
            self.replace_day(name, self.spark.createDataFrame([], schemas.TABLES[name]), d)

    def staged(self, df: DataFrame) -> DataFrame:
        """``df`` written to a staging folder of the store and read back.

        Used before overwriting a table that ``df`` itself reads: the
        overwrite then reads the staged copy, never the files it replaces.
        """
        path = f"{self.root}/_staging/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_version(self, name: str, df: DataFrame) -> int:
        """Write a whole table as its next version and return the version number.

        The input may read the current version; a new folder is written, so the
        read and the write never touch the same files.
        """
        done = self.versions(name)
        version = (done[-1] + 1) if done else 1
        path = f"{self.table_dir(name)}/v={version}"
        df.select(*schemas.TABLES[name].fieldNames()).write.mode("overwrite").parquet(path)
        return version

    def publish(self, names, version: str | None = None, count: bool = True) -> DataFrame:
        """Publish the named tables as a new version and list it.

        Only what no earlier version holds is copied: days whose files have changed since, and
        tables read from the seed for the first time. A version lists the folders of all its
        days, its own and older ones, which are never written again. Its manifest row comes
        last, and readers take the newest version that has one, so they switch only once
        everything is in place. ``count`` reads each table's row count back for the manifest.
        """
        version = version or uuid.uuid4().hex
        held = self._held()
        pieces = [piece for name in names for piece in [(name, "", "listed", ""), *self._pieces(name, version, held)]]
        self.spark.createDataFrame(pieces, PIECES).coalesce(1).write.parquet(f"{self.root}/_published/{version}/_pieces")
        rows = [(name, version, self.read_published(name, version).count() if count else None) for name in names]
        manifest = self.spark.createDataFrame(rows, "table_name string, version string, rows bigint")
        manifest.withColumn("published_at", F.current_timestamp()).write.mode("append").parquet(
            f"{self.root}/_published/_manifest")
        return manifest

    def _held(self) -> dict[tuple[str, str, str], str]:
        """Folders of the newest version by table, day and the state of the files they were copied from."""
        if not self.fs.exists(f"{self.root}/_published/_manifest"):
            return {}
        pieces = self.spark.read.schema(PIECES).parquet(f"{self.root}/_published/{self.newest_published()}/_pieces")
        return {(r["table_name"], r["day"], r["state"]): r["folder"] for r in pieces.collect()}  # one per table and day

    def _pieces(self, name: str, version: str, held: dict) -> list[tuple[str, str, str, str]]:
        """(table, day, state, folder) of all that the new version of a table consists of; copies what is new."""
        copy = f"{self.root}/_published/{version}/{name}"
        if name in VERSIONED:
            if self.has_own(name):  # a version folder is written once, so it can be read as it is
                return [(name, "", "own", f"{self.table_dir(name)}/v={self.versions(name)[-1]}")]
            if (name, "", "seed") not in held:
                self.read(name).write.parquet(copy)
            return [(name, "", "seed", held.get((name, "", "seed"), copy))]
        # Names of part files are never used twice, so they tell a replaced day from the one before.
        files = lambda d: ",".join(sorted(self.fs.children(self.partition_dir(name, d))))
        own = {d.isoformat(): hashlib.sha256(files(d).encode()).hexdigest() for d in self.own_days(name)}
        seeded = {day: folder for (table, day, state), folder in held.items() if table == name and state == "seed" and day not in own}
        new_seed = self.seed is not None and not any(key[0] == name for key in held)
        fresh = [day for day, state in own.items() if (name, day, state) not in held]
        col = schemas.PARTITION_COLUMN[name]
        rows = self.read(name)
        day = F.coalesce(F.col(col).cast("string"), F.lit("none"))
        if not new_seed:
            rows = rows.where(day.isin(fresh))
        if new_seed or fresh:
            rows.withColumn("_day", day).hint("rebalance", "_day").write.partitionBy("_day").parquet(copy)
        copied = {c[len("_day="):]: f"{copy}/{c}" for c in self.fs.children(copy) if c.startswith("_day=")}
        return ([(name, d, state, held.get((name, d, state)) or copied.get(d, "")) for d, state in own.items()]
                + [(name, d, "seed", folder) for d, folder in seeded.items()]
                + [(name, d, "seed", folder) for d, folder in copied.items() if d not in own])

    def newest_published(self) -> str:
        """The newest complete version. Readers that need several tables look it up once and read all from it."""
        if not self.fs.exists(f"{self.root}/_published/_manifest"):
            raise LookupError("nothing has been published")
        manifest = self.spark.read.parquet(f"{self.root}/_published/_manifest")
        return manifest.agg(F.max_by("version", "published_at")).collect()[0][0]

    def read_published(self, name: str, version: str | None = None) -> DataFrame:
        """A table as of one published version, by default the newest."""
        version = version or self.newest_published()
        pieces = self.spark.read.schema(PIECES).parquet(f"{self.root}/_published/{version}/_pieces")
        folders = [r["folder"] for r in pieces.where(F.col("table_name") == name).collect()]  # one per day
        if not folders:
            raise LookupError(f"version {version} has no table {name}")
        schema = schemas.TABLES[name]
        folders = [folder for folder in folders if folder]  # a day without rows has none
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders).select(*schema.fieldNames())


def new_store(spark: SparkSession, seed: str | None, label: str = "store") -> Store:
    """A fresh store folder under the session's warehouse directory."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return Store(spark, f"{base}/snapshift-{label}-{uuid.uuid4().hex[:12]}", seed=seed)
