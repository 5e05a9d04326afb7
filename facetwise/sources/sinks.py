"""Writers of the stored warehouse tables.

* Dimensions are replaced in full: the new rows are first written to a staging
  folder, so a failing build leaves the previous table in place, then copied over.
* The fact is stored with one folder per checkout day.  Its writes rebalance rows
  by day, which lets adaptive execution split a very busy day over several tasks
  and pack quiet days together.
* A keyed merge searches only the days that may hold one of its keys, rewrites only those
  it touches and is restartable: it records its staged result in a manifest before it
  publishes any day.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwise import storage
from facetwise.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small
from facetwise.operators.store_lists import row_per_store_key, with_store_lists
from facetwise.sources.day_index import DayIndex

PARTITION_COLUMN = "checkout_date"
FOLDER_MOVES = 16  # day folders that are moved at the same time
SORTED_ROWS = 250_000  # fact rows that a task of a clustered write sorts, a few hundred MB


# ---------------------------------------------------------------- whole tables

def _next_version(path: str) -> tuple[str, str]:
    """Folder name prefix of versions of a table that wait to replace it."""
    name = path.rstrip("/").rsplit("/", 1)
    return name[0], f"_{name[-1]}.next."


def current_path(spark: SparkSession, path: str) -> str:
    """Where the table lies: at ``path``, or in the finished next version when a
    replacement was interrupted between its two moves."""
    if storage.exists(spark, path):
        return path
    for version in reversed(storage.siblings(spark, path, _next_version(path)[1])):
        if storage.exists(spark, f"{version}/_SUCCESS"):
            return version
    return path


def write_table(df: DataFrame, path: str, staging_root: str, sort_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df``; returns the table read back.

    The new version is written once, beside the table, and then takes its place by two
    folder moves.  A failed write leaves the old table untouched, and a replacement
    interrupted between the moves is read from the new version and finished by the next
    run.  Replaced versions move to ``staging_root``."""
    spark = df.sparkSession
    found = current_path(spark, path)
    if found != path:
        storage.rename(spark, found, path)
    out = df.orderBy(*sort_by) if sort_by else df
    version = _new_version(path)
    out.write.parquet(version)
    _take_place(spark, version, path, staging_root)
    return spark.read.parquet(path)


def _new_version(path: str) -> str:
    folder, prefix = _next_version(path)
    return f"{folder}/{prefix}{uuid.uuid4().hex}"


def _take_place(spark: SparkSession, version: str, path: str, staging_root: str) -> None:
    if storage.exists(spark, path):
        storage.rename(spark, path, f"{staging_root.rstrip('/')}/replaced-{uuid.uuid4().hex}")
    storage.rename(spark, version, path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(current_path(spark, path))


# ---------------------------------------------------------------- day-partitioned fact

def read_partitioned(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a day-partitioned table, one row per store key, with the day in its original place."""
    return row_per_store_key(read_listed(spark, path, columns))


def read_listed(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The table's rows as they are stored."""
    df = spark.read.option("basePath", path).parquet(path)
    return df.withColumn(PARTITION_COLUMN, F.col(PARTITION_COLUMN).cast("date")).select(*columns)


def write_partitioned(df: DataFrame, path: str, mode: str = "overwrite", rebalance: bool = True) -> None:
    """One folder per checkout day (NULL days in a folder of their own).

    With ``rebalance`` the rows are first shuffled by day; pass False when the
    input is already clustered by day, and each task then only sorts locally.
    The explicit sort lets each task write one day after another with a single
    open file."""
    out = df.hint("rebalance", PARTITION_COLUMN) if rebalance else df
    out.sortWithinPartitions(PARTITION_COLUMN).write.mode(mode).partitionBy(PARTITION_COLUMN).parquet(path)


def create_partitioned(df: DataFrame, path: str, staging_root: str, rebalance: bool = True) -> None:
    """First load of a day-partitioned table: it appears at ``path`` once all of its days are
    written, so a load that stops part way leaves no table and is repeated in full."""
    version = _new_version(path)
    write_partitioned(df, version, rebalance=rebalance)
    _take_place(df.sparkSession, version, path, staging_root)


def write_clustered(df: DataFrame, path: str, by: list[str] | None = None) -> None:
    """Day-partitioned, with rows inside each file sorted by ``by`` (NULLs first).

    Tasks get equal ranges of days and orders, so a busy day is split and each task sorts a
    bounded number of rows.  Lists of store keys are resolved after the shuffle."""
    by = by or ["store_sk", "customer_sk"]
    tasks = row_per_store_key(df).count() // SORTED_ROWS + 1
    (
        row_per_store_key(df.repartitionByRange(tasks, PARTITION_COLUMN, F.xxhash64("order_id")))
        .sortWithinPartitions(PARTITION_COLUMN, *[F.col(c).asc_nulls_first() for c in by])
        .write.mode("overwrite")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def stored_days(spark: SparkSession, path: str) -> list[date | None]:
    """Days that have a folder; None stands for rows without a day."""
    values = storage.partition_values(spark, path, PARTITION_COLUMN)
    return [None if v is None else date.fromisoformat(v) for v in values]


def latest_day(spark: SparkSession, path: str):
    """The stored high-water mark: the latest day that holds rows, or None when the
    table is absent or holds no rows.

    Day folders are listed without reading data; only the newest folder is
    counted, to skip a day whose rows all moved away (it keeps an empty file)."""
    if not storage.has_data_files(spark, path):
        return None
    for day in sorted((d for d in stored_days(spark, path) if d is not None), reverse=True):
        folder = f"{path.rstrip('/')}/{PARTITION_COLUMN}={day.isoformat()}"
        if spark.read.parquet(folder).limit(1).count():
            return day
    return None


# ---------------------------------------------------------------- keyed merge

@dataclass
class MergeManifest:
    load_id: str
    status: str
    staged: str
    days: list = field(default_factory=list)
    empty_days: list = field(default_factory=list)
    published_days: list = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps(self.__dict__)


def _manifest_path(work_dir: str) -> str:
    return f"{work_dir.rstrip('/')}/manifest"


def read_manifest(spark: SparkSession, work_dir: str) -> MergeManifest | None:
    path = _manifest_path(work_dir)
    if not storage.has_data_files(spark, path):
        return None
    text = spark.read.text(path).first()[0]
    return MergeManifest(**json.loads(text))


def write_manifest(spark: SparkSession, work_dir: str, manifest: MergeManifest) -> None:
    spark.createDataFrame([(manifest.to_json(),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(_manifest_path(work_dir))


def _day_text(d) -> str | None:
    return None if d is None else d.isoformat()


def on_days(days: Iterable[date | None]) -> F.Column:
    """Whether a row lies on one of ``days``; None stands for rows without a day."""
    col = F.col(PARTITION_COLUMN)
    named = [d for d in days if d is not None]
    cond = col.isin(*named) if named else F.lit(False)
    if any(d is None for d in days):
        cond = cond | col.isNull()
    return cond


def stage_merge(
    spark: SparkSession,
    target_path: str,
    delta: DataFrame,
    work_dir: str,
    columns: list[str],
    key: str,
    load_id: str | None = None,
    index: DayIndex | None = None,
    replace_from: date | None = None,
) -> MergeManifest:
    """Compute the merged content of every affected day and stage it.

    Target rows whose key occurs in the delta are removed and every delta row is inserted;
    NULL keys never match.  Affected days are the delta's days and the days of removed rows,
    since the key carries no date and an update can move a row to another day.

    With ``index`` keys are read only from the days that may hold one of the delta's orders, and
    the delta's own days are recorded there.  With ``replace_from`` the delta holds all rows from
    that day on, so every stored row of those days is removed, with or without a key."""
    load_id = load_id or uuid.uuid4().hex[:12]
    base = f"{work_dir.rstrip('/')}/{load_id}"
    with_store_lists(delta).select(*columns).write.mode("overwrite").parquet(f"{base}/delta")
    d = spark.read.parquet(f"{base}/delta").select(*columns)

    target_exists = storage.has_data_files(spark, target_path)
    keys = d.where(F.col(key).isNotNull()).select(F.col(key).alias("_k")).distinct()
    delta_keys = broadcast_if_small(keys)

    days = {r[0] for r in d.select(PARTITION_COLUMN).distinct().collect()}
    if target_exists:
        target = with_store_lists(read_listed(spark, target_path, columns))
        stored = stored_days(spark, target_path)
        if replace_from is not None:
            days |= {day for day in stored if day is not None and day >= replace_from}
        # Which of the other days hold a matching key: only the key column is read there.
        searched = set(stored if index is None else index.days_of(d, stored)) - days
        moved = target.where(on_days(searched)).join(delta_keys, F.col(key) == F.col("_k"), "left_semi")
        days |= {r[0] for r in moved.select(PARTITION_COLUMN).distinct().collect()}
        day_list = sorted(days, key=lambda x: (x is None, x))
        kept = target.where(on_days(day_list)).join(delta_keys, target[key] == F.col("_k"), "left_anti")
        if replace_from is not None:
            kept = kept.where(F.col(PARTITION_COLUMN).isNull() | (F.col(PARTITION_COLUMN) < F.lit(replace_from)))
        result = kept.unionByName(d)
    else:
        day_list = sorted(days, key=lambda x: (x is None, x))
        result = d
    if index is not None:
        index.record(d)
    # Rows that a shuffled join has scattered are gathered by day again, so that the number
    # of files per day stays small.
    write_partitioned(result, f"{base}/result", rebalance=keys.count() > BROADCAST_ROW_LIMIT)
    present = set()
    if storage.has_data_files(spark, f"{base}/result"):
        present = set(storage.partition_values(spark, f"{base}/result", PARTITION_COLUMN))
    manifest = MergeManifest(
        load_id=load_id,
        status="staged",
        staged=f"{base}/result",
        days=[_day_text(x) for x in day_list],
        empty_days=[_day_text(x) for x in day_list if _day_text(x) not in present],
    )
    write_manifest(spark, work_dir, manifest)
    return manifest


def _partition_folder(target_path: str, day: str | None) -> str:
    value = "__HIVE_DEFAULT_PARTITION__" if day is None else day
    return f"{target_path.rstrip('/')}/{PARTITION_COLUMN}={value}"


def _day_folders(spark: SparkSession, path: str) -> set[str | None]:
    """Days that have a folder under ``path``, found by one listing."""
    return set(storage.partition_values(spark, path, PARTITION_COLUMN)) if storage.exists(spark, path) else set()


def publish_merge(
    spark: SparkSession,
    target_path: str,
    manifest: MergeManifest,
    work_dir: str,
    columns: list[str],
    only_days: list | None = None,
) -> MergeManifest:
    """Put the staged days in place of the affected ones by moving folders.

    A replaced or emptied day moves to the load's ``replaced`` folder.  Publishing again
    finishes a load that stopped at any point."""
    todo = manifest.days if only_days is None else [d for d in manifest.days if d in only_days]
    replaced_path = f"{work_dir.rstrip('/')}/{manifest.load_id}/replaced"
    staged, live, replaced = (_day_folders(spark, p) for p in (manifest.staged, target_path, replaced_path))

    def publish(day: str | None) -> None:
        place = _partition_folder(target_path, day)
        ready = day in staged
        if (ready or day in manifest.empty_days) and day in live and day not in replaced:
            storage.rename(spark, place, _partition_folder(replaced_path, day))
        if ready:
            storage.rename(spark, _partition_folder(manifest.staged, day), place)

    with ThreadPoolExecutor(FOLDER_MOVES) as moves:
        list(moves.map(publish, todo))
    manifest.published_days = sorted(set(manifest.published_days) | set(d for d in todo if d is not None))
    if only_days is None:
        manifest.status = "done"
    write_manifest(spark, work_dir, manifest)
    return manifest


def upsert_by_key(
    spark: SparkSession,
    target_path: str,
    delta: DataFrame,
    work_dir: str,
    columns: list[str],
    key: str = "order_item_sk",
    index: DayIndex | None = None,
    replace_from: date | None = None,
) -> MergeManifest:
    """Merge ``delta`` into the day-partitioned table at ``target_path`` by key, as
    ``stage_merge`` describes.

    A merge that a previous run staged but did not finish is completed first."""
    pending = read_manifest(spark, work_dir)
    if pending is not None and pending.status != "done":
        publish_merge(spark, target_path, pending, work_dir, columns)
    manifest = stage_merge(
        spark, target_path, delta, work_dir, columns, key, index=index, replace_from=replace_from
    )
    return publish_merge(spark, target_path, manifest, work_dir, columns)


def resume_pending(spark: SparkSession, target_path: str, work_dir: str, columns: list[str]) -> MergeManifest | None:
    """Finish a staged merge left by an interrupted run, if any."""
    pending = read_manifest(spark, work_dir)
    if pending is not None and pending.status != "done":
        return publish_merge(spark, target_path, pending, work_dir, columns)
    return None
