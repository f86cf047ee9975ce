"""Parquet tables with branches and changing partition layouts, kept as views in Spark's catalog.

Data lies in Parquet folders that are never changed once written.  A table is a view over the folders that make up
its present state, so every change is one new view.  A branch is a database with views of its own: it starts with the
state of another branch, and both may then go separate ways over the same folders.  Merging gives the other branch
the state of this one, unless it has changed since.

A partition field is an expression over the table's columns.  Folders written before a field was added keep their
layout; the view works the field out for them and reads it from the folder names of the others.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.joins import checked_broadcast


class MergeConflict(RuntimeError):
    pass


@dataclass(frozen=True)
class State:
    """What a table consists of at one time."""

    columns: list[str]
    # SQL expressions of the partition fields, and the folders of data with the fields that each is laid out by.
    fields: dict[str, str] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)

    def query(self) -> str:
        """SQL that reads all folders as one table."""
        parts = []
        for folder, laid_out in self.folders.items():
            fields = [f"`{name}`" if name in laid_out else f"{sql} AS `{name}`" for name, sql in self.fields.items()]
            parts.append(f"SELECT {', '.join([*(f'`{c}`' for c in self.columns), *fields])} FROM parquet.`{folder}`")
        return " UNION ALL ".join(parts)


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Catalog:
    """Tables under the folder ``root``; ``name`` starts the names of its databases and is a new one by default.

    Used in a ``with`` block, the databases made inside are dropped at its end; folders of data stay.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name or f"tables_{uuid.uuid4().hex[:12]}"
        self._made: list[str] = []

    def __enter__(self) -> Catalog:
        return self

    def __exit__(self, *_) -> None:
        for database in self._made:
            self.spark.sql(f"DROP DATABASE {database} CASCADE")

    def _view(self, table: str, branch: str) -> str:
        return f"`{self.name}_{branch}`.`{table}`"

    def _property(self, table: str, branch: str, name: str) -> str:
        return self.spark.sql(f"SHOW TBLPROPERTIES {self._view(table, branch)} ({_literal(name)})").first()["value"]

    def state(self, table: str, branch: str = "main") -> State:
        return State(**json.loads(self._property(table, branch, "state")))

    def _publish(self, table: str, branch: str, state: State, base: str = "") -> None:
        """Make ``state`` the table's present one; ``base`` is the state that the branch started from."""
        database = f"`{self.name}_{branch}`"
        if not self.spark.catalog.databaseExists(database.strip("`")):
            self.spark.sql(f"CREATE DATABASE {database} LOCATION {_literal(f'{self.root}/{branch}.db')}")
            self._made.append(database)
        properties = f"('state' = {_literal(json.dumps(asdict(state)))}, 'base' = {_literal(base)})"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._view(table, branch)} TBLPROPERTIES {properties} AS {state.query()}")

    def _change(self, table: str, branch: str, state: State) -> None:
        self._publish(table, branch, state, self._property(table, branch, "base"))

    def _write(self, table: str, rows: DataFrame, state: State, sort_by: Sequence[str] = (), spread: bool = True) -> State:
        """``state`` with a new folder of ``rows`` in the present layout."""
        folder, fields = f"{self.root}/{table}-{uuid.uuid4().hex[:12]}", list(state.fields)
        rows = rows.select(*[f"`{c}`" for c in state.columns]).withColumns({name: F.expr(sql) for name, sql in state.fields.items()})
        return self._write_laid_out(folder, rows, state, fields, sort_by, spread)

    @staticmethod
    def _write_laid_out(folder: str, rows: DataFrame, state: State, fields: list[str], sort_by: Sequence[str], spread: bool) -> State:
        order = [*fields, *(c for c in sort_by if c not in fields)]
        if fields and spread:
            # Each task writes a run of neighbouring values: few files, and a frequent value is dealt to several tasks.
            tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            rows = rows.repartitionByRange(tasks, *order)
        if order:
            rows = rows.sortWithinPartitions(*order)
        rows.write.partitionBy(*fields).parquet(folder)
        place = rows.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*=*")
        if fields and not place.getFileSystem(rows.sparkSession.sparkContext._jsc.hadoopConfiguration()).globStatus(place):
            # Without rows there is no partition, and without a file no schema.
            folder, fields = f"{folder}-empty", []
            rows.select(*[f"`{c}`" for c in state.columns]).limit(0).write.parquet(folder)
        return replace(state, folders={**state.folders, folder: fields})

    def exists(self, table: str, branch: str = "main") -> bool:
        return self.spark.catalog.tableExists(self._view(table, branch))

    def create_if_missing(self, table: str, rows: DataFrame, fields: dict[str, str] | None = None, sort_by: Sequence[str] = ()) -> bool:
        """``CREATE TABLE IF NOT EXISTS ... AS SELECT``: returns False and writes nothing if the table exists."""
        if self.exists(table):
            return False
        self._publish(table, "main", self._write(table, rows, State(rows.columns, fields or {}), sort_by))
        return True

    def read(self, table: str, branch: str = "main") -> DataFrame:
        """The table's columns and partition fields, old and new layouts together."""
        return self.spark.table(self._view(table, branch))

    def append(self, table: str, rows: DataFrame, branch: str = "main") -> None:
        self._change(table, branch, self._write(table, rows, self.state(table, branch)))

    def replace(self, table: str, rows: DataFrame, branch: str = "main", sort_by: Sequence[str] = ()) -> None:
        """Make ``rows`` the whole content of the table on one branch, in the present layout."""
        self._change(table, branch, self._write(table, rows, replace(self.state(table, branch), folders={}), sort_by))

    def delete_where(self, table: str, condition: Column, branch: str = "main") -> None:
        """``DELETE FROM table WHERE condition``: rows where the condition is null stay, and so does the layout."""
        self.replace(table, self.read(table, branch).filter(~F.coalesce(condition, F.lit(False))), branch)

    def add_partition_field(self, table: str, name: str, sql: str, branch: str = "main") -> None:
        """Lay out rows written from now on by ``sql`` as well; files already there stay as they are."""
        state = self.state(table, branch)
        self._change(table, branch, replace(state, fields={**state.fields, name: sql}))

    def compact(self, table: str, branch: str = "main", max_rows: int = 1_000_000, sort_by: Sequence[str] = ()) -> None:
        """Rewrite all files into the present layout: per partition, as few as hold ``max_rows`` rows each."""
        state, rows = self.state(table, branch), self.read(table, branch)
        fields = list(state.fields)
        sizes = checked_broadcast(rows.groupBy(*[F.col(f).alias(f"_{f}") for f in fields]).agg(F.ceil(F.count(F.lit(1)) / max_rows).alias("_files")))
        same = F.lit(True)
        for name in fields:
            same = same & F.col(name).eqNullSafe(F.col(f"_{name}"))
        # Every file's rows are dealt to one task.
        dealt = rows.join(sizes, same).withColumn("_file", F.pmod(F.xxhash64(*[f"`{c}`" for c in state.columns]), "_files"))
        dealt = dealt.repartition(*fields, "_file").select(*rows.columns)
        folder = f"{self.root}/{table}-{uuid.uuid4().hex[:12]}"
        self._change(table, branch, self._write_laid_out(folder, dealt, replace(state, folders={}), fields, sort_by, spread=False))

    def file_counts(self, table: str, branch: str = "main") -> DataFrame:
        """The number of data files per combination of partition fields, for a table in one layout."""
        state = self.state(table, branch)
        (folder,) = state.folders
        files = self.spark.read.parquet(folder).select(*state.fields, F.col("_metadata.file_path").alias("file"))
        return files.groupBy(*state.fields).agg(F.countDistinct("file").alias("files"))

    def create_branch(self, branch: str, tables: Sequence[str], source: str = "main") -> bool:
        """``CREATE BRANCH IF NOT EXISTS``: the branch starts with the tables as ``source`` has them."""
        missing = [t for t in tables if not self.exists(t, branch)]
        for table in missing:
            state = self.state(table, source)
            self._publish(table, branch, state, json.dumps(asdict(state)))
        return bool(missing)

    def merge_branch(self, branch: str, tables: Sequence[str], target: str = "main") -> None:
        """Give ``target`` the tables of the branch; fail if it changed one since the branch was made."""
        for table in tables:
            if self._property(table, target, "state") != self._property(table, branch, "base"):
                raise MergeConflict(f"{target} changed table {table} since branch {branch} was made")
        for table in tables:
            state = self.state(table, branch)
            self._change(table, target, state)
            self._publish(table, branch, state, json.dumps(asdict(state)))


def differences(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``key, change, old, new, lines``: the keys whose row differs between two states of a table.

    ``change`` is added, deleted or changed, ``old`` and ``new`` hold the row's other columns, and ``lines`` counts
    the rows that the old state has.  Rows of one key are copies of each other.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in old.columns if c != key])
    sides = [df.groupBy(F.col(key).alias(f"_{name}")).agg(F.min(others).alias(name), F.count(F.lit(1)).alias(f"n_{name}")) for df, name in ((old, "old"), (new, "new"))]
    joined = sides[0].join(sides[1], F.col("_old").eqNullSafe(F.col("_new")), "full")
    change = F.when(F.col("n_old").isNull(), "added").when(F.col("n_new").isNull(), "deleted").when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    found = joined.select(F.coalesce("_old", "_new").alias(key), change.alias("change"), "old", "new", F.coalesce("n_old", F.lit(0)).alias("lines"))
    return found.filter(F.col("change").isNotNull())
