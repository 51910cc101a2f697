"""A silver lake: tables that take in landed files set by set and stay readable throughout.

Every merged set and every compaction writes new folders and then a new
version file, which lists the folders that make up each table. That file
appears in one step. Readers follow the latest one, so a run that breaks off
leaves the tables as they were.

Merged sets keep superseded rows, which reading removes. Compaction stores
the current rows alone; until the next merge, reading is then a plain scan.
Stored rows keep their file and position, by which files that arrive late
find their place however old their names are.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from social_lake.operators.dedup import conform, keep_latest
from social_lake.operators.dispatch import ENTITIES
from social_lake.operators.extract import carried, item_column
from social_lake.operators.normalize import typed_values
from social_lake.plans.refresh import counted, part_errors, part_rows, write_parts
from social_lake.plans.silver import order_columns
from social_lake.schemas import ERRORS, ID_COLUMN, SILVER, struct_type
from social_lake.session import remove_folder

ERROR_TABLE = "errors"


def split_by_name_date(files: DataFrame, cut: str) -> tuple[DataFrame, DataFrame]:
    """Split landed files into those whose name carries a ``yyyyMMdd`` date before ``cut``
    and all others (later dates and names without a date)."""
    day = F.regexp_extract(F.col("source_file"), r"(20\d{6})", 1)
    early = (day != "") & (day < F.lit(cut))
    return files.where(early), files.where(~early)


def table_columns(table: str) -> list[tuple[str, str]]:
    """Stored columns of a table: those that readers see, and the order of its rows."""
    if table == ERROR_TABLE:
        return ERRORS
    return SILVER[table] + [(c, "bigint") for c in order_columns(table) if c != "source_file"]


class SilverLake:
    """The silver tables and the error ledger in ``folder``, on storage that all workers share.

    A version lists, per table, the folders of its merged sets by their
    number, and whether its rows are current as they are stored. One writer at
    a time can make the next version; another one gets an error and may merge again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._made: set[str] = set()

    # ---- versions ----

    def _hadoop(self):
        jvm = self.spark.sparkContext._jvm
        return jvm, jvm.org.apache.hadoop.fs, self.spark.sparkContext._jsc.hadoopConfiguration()

    def version(self) -> tuple[int, dict]:
        """Number and content of the latest version; 0 and empty tables for a new lake."""
        jvm, fs, conf = self._hadoop()
        home = fs.Path(f"{self.folder}/versions")
        store = home.getFileSystem(conf)
        names = [s.getPath().getName() for s in store.listStatus(home)] if store.exists(home) else []
        number = max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=0)
        if not number:
            return 0, {t: {"sets": {}, "current": True} for t in (*ENTITIES, ERROR_TABLE)}
        stream = store.open(fs.Path(home, f"{number}.json"))
        try:
            return number, json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, number: int, tables: dict) -> None:
        """Make ``tables`` version ``number`` in one step; fails if that version exists."""
        jvm, fs, conf = self._hadoop()
        draft = fs.Path(f"{self.folder}/drafts/{uuid.uuid4().hex}")
        stream = draft.getFileSystem(conf).create(draft)
        stream.write(bytearray(json.dumps(tables), "utf-8"))
        stream.close()
        target = fs.Path(f"{self.folder}/versions/{number}.json")
        target.getFileSystem(conf).mkdirs(target.getParent())
        never_replace = self.spark.sparkContext._gateway.new_array(getattr(jvm, "org.apache.hadoop.fs.Options$Rename"), 0)
        fs.FileContext.getFileContext(target.toUri(), conf).rename(draft, target, never_replace)

    def _new_folder(self, table: str) -> str:
        name = f"{table}/{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    # ---- writing ----

    def merge(self, files: DataFrame, number: int) -> None:
        """Take in a set of landed files as set ``number``.

        Merging a set again under its number replaces it. Files that came in
        under another number add rows equal to stored ones, which count once.
        """
        version, tables = self.version()
        staging = f"{self.folder}/staging/{uuid.uuid4().hex}"
        parts = write_parts(files, staging)
        for table in tables:
            if table == ERROR_TABLE:
                rows = part_errors(parts)
            else:
                rows = typed_values(table, part_rows(parts, table), SILVER[table], carried(table), item_column(table))
            name = self._new_folder(table)
            conform(rows, table_columns(table)).write.parquet(f"{self.folder}/{name}")
            tables[table]["sets"][str(number)] = name
            tables[table]["current"] = False
        self._commit(version + 1, tables)
        remove_folder(self.spark, staging)

    def compact(self) -> None:
        """Store only the current rows of every table. Tables without merges since the last time stay as they are."""
        version, tables = self.version()
        if all(t["current"] for t in tables.values()):
            return
        for table, state in tables.items():
            if not state["current"]:
                name = self._new_folder(table)
                self._current(table, state).write.parquet(f"{self.folder}/{name}")
                tables[table] = {"sets": {"compacted": name}, "current": True}
        self._commit(version + 1, tables)

    def drop_superseded(self) -> list[str]:
        """Delete folders made by this object that the latest version no longer uses; returns all others.

        Call it when no reader of an earlier version is left. Folders of
        earlier runs are never deleted, only named.
        """
        _, tables = self.version()
        used = {name for t in tables.values() for name in t["sets"].values()}
        for name in self._made - used:
            remove_folder(self.spark, f"{self.folder}/{name}")
        self._made &= used
        _, fs, conf = self._hadoop()
        homes = [fs.Path(f"{self.folder}/{t}") for t in tables]
        stores = [(h, h.getFileSystem(conf)) for h in homes]
        left = [f"{h.getName()}/{s.getPath().getName()}" for h, store in stores if store.exists(h) for s in store.listStatus(h)]
        return sorted(set(left) - used)

    # ---- reading ----

    def _stored(self, table: str, state: dict) -> DataFrame:
        schema = struct_type(table_columns(table))
        folders = [f"{self.folder}/{name}" for name in state["sets"].values()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _current(self, table: str, state: dict) -> DataFrame:
        rows = self._stored(table, state)
        if state["current"]:
            return rows
        if table == ERROR_TABLE:
            return rows.dropDuplicates(["source_file", "stage"])
        return keep_latest(rows, ID_COLUMN[table], order_columns(table))

    def read(self, table: str) -> DataFrame:
        """The current rows of a silver table or of the error ledger."""
        _, tables = self.version()
        return conform(self._current(table, tables[table]), ERRORS if table == ERROR_TABLE else SILVER[table])

    def counts(self, with_errors: bool = False) -> DataFrame:
        tables = [*ENTITIES, *([ERROR_TABLE] if with_errors else [])]
        return counted(self.spark, [(t, self.read(t).count()) for t in tables])


def silver_stream(landed: DataFrame, lake: SilverLake, checkpoint_dir: str, available_now: bool = True):
    """Keep a silver lake up to date from a stream of landed files.

    ``landed`` is a streaming (source_file, body) DataFrame. Each micro-batch is
    merged as a set of its own number, so a restart that replays a batch
    replaces it. Returns the running query.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        lake.merge(batch, batch_id)

    writer = landed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
