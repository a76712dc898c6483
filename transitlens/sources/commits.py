"""Commit logs: which folders of a stored table count, changed in one atomic step.

Writers only ever add new folders below a table's root.  What readers see is
the newest list of live folders, so rows are added, replaced or removed by
committing another list.  A stop at any point leaves the last list, and with it
the last content, whole.  Folders that no list names any more are cleared from
storage afterwards; what a stopped run leaves behind goes with the next one.

The list is a small Parquet file, written to a few slots in turn, so the log
doesn't grow.  A root takes one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitlens.settings import ensure_small_tasks

LOG = "_log"
SLOTS = 8
_LIST = "number long, folders array<string>"


def read_if_present(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).option("ignoreMissingFiles", "true").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def live_folders(spark: SparkSession, root: str) -> list[str]:
    """The folders below ``root`` that count now, as paths relative to it."""
    return _newest(spark, root)[1]


def _newest(spark: SparkSession, root: str) -> tuple[int, list[str]]:
    log = read_if_present(spark, f"{root}/{LOG}", _LIST)
    newest = log.orderBy(F.desc("number")).first() if log is not None else None
    return (newest["number"], newest["folders"]) if newest else (0, [])


def commit(spark: SparkSession, root: str, folders: list[str]) -> None:
    """Make ``folders`` the content of ``root``; the oldest list makes room for it."""
    number = _newest(spark, root)[0] + 1
    (spark.createDataFrame([(number, sorted(folders))], _LIST).coalesce(1)
     .write.mode("overwrite").parquet(f"{root}/{LOG}/slot={number % SLOTS}"))


def read_folders(spark: SparkSession, root: str, folders: list[str], schema: StructType) -> DataFrame:
    """The rows of some folders, with the values that their names give to partition columns."""
    if not folders:
        return spark.createDataFrame([], schema)
    ensure_small_tasks(spark)
    return spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/{f}" for f in folders])


def stored_folders(spark: SparkSession, root: str) -> set[str]:
    """All partition folders that storage holds below ``root``, live or not."""
    files = read_if_present(spark, root, "no_column int")
    above = sum("=" in part for part in root.split("/"))        # the root may lie in such a folder itself
    return set() if files is None else {
        "/".join([part for part in f.split("/")[:-1] if "=" in part][above:]) for f in files.inputFiles()}


def clear_folders(spark: SparkSession, root: str, keys: list[str], folders: list[str]) -> None:
    """Take partition folders out of storage, by overwriting them with no rows.

    ``keys`` are the table's partition columns.  A folder may name only the first of them.
    """
    if not folders:
        return
    table = f"cleared_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"`{c}` STRING" for c in ["no_column", *keys])
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet OPTIONS (partitionOverwriteMode 'static') "
              f"PARTITIONED BY ({', '.join(keys)}) LOCATION '{root}'")
    try:
        for folder in sorted(folders):
            values = dict(part.split("=", 1) for part in folder.split("/"))
            partition = ", ".join(f"{k}='{values[k]}'" if k in values else k for k in keys)
            nulls = ", ".join(["CAST(NULL AS STRING)"] * (1 + len(keys) - len(values)))
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({partition}) SELECT {nulls} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
