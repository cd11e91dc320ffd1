"""Distributed listing of the CSV files under a folder.

The tree is traversed breadth-first so that no task has to walk a whole subtree. Folders are
repartitioned at each level, and files are repartitioned before they are opened. The largest unit
of work is listing a single folder.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.ingest.file_access import list_entries, probe_files
from starloom.operators.relational import union_all
from starloom.sources.scratch import ScratchDir

_ENTRY_SCHEMA = "file_path string, is_folder boolean"
_FILE_SCHEMA = (
    "file_path string, size bigint, modified_ns bigint, head binary, problem string"
)


def find_files(spark: SparkSession, folder_uri: str, scratch: ScratchDir) -> DataFrame:
    """Recursively list the `file_path` of every `.csv` file without opening any of them."""
    list_level = partial(list_entries, folder_uri=folder_uri)
    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS file_path", "true AS is_folder"
    )
    pending_df = root_df.mapInArrow(list_level, _ENTRY_SCHEMA)
    level_dfs = []
    while not level_dfs or not pending_df.isEmpty():
        level_dfs.append(
            scratch.hold(
                repartition_by_path(pending_df).mapInArrow(list_level, _ENTRY_SCHEMA)
            )
        )
        pending_df = level_dfs[-1].where("is_folder")
    return union_all(level_dfs).where(~F.col("is_folder")).select("file_path")


def read_file_metadata(paths_df: DataFrame, folder_uri: str) -> DataFrame:
    """Read each file's `size`, `modified_ns` and first bytes (`head`), or report its `problem`."""
    return repartition_by_path(paths_df).mapInArrow(
        partial(probe_files, folder_uri=folder_uri), _FILE_SCHEMA
    )


def repartition_by_path(df: DataFrame) -> DataFrame:
    """Repartition by `file_path` across all cores, for work with a uniform cost per path."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, "file_path")
