"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import itertools
import re
import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.filesystem import OwnedFolder, escape_glob

# Scans are split by size in bytes, and duplicate rows compress to almost nothing. Capping the rows
# per file prevents skew from a large number of duplicates being read by a single task.
_ROWS_PER_FILE = 250_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), optional only in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


class ScratchDir:
    """A temporary directory under the shared checkpoint directory.

    When used as a context manager, it is deleted on exit. Otherwise it lasts until the application
    ends, so DataFrames that read from it can be returned to the caller.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = OwnedFolder(spark, get_checkpoint_dir(spark))
        self._folder.remove_at_exit()
        self._numbers = itertools.count()

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        """Return an unused path in the directory."""
        return self._folder / str(next(self._numbers))

    def hold(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize `rows` as Parquet and return a DataFrame that reads the result.

        Like a checkpoint, this truncates the lineage. It also enables column pruning downstream
        and gives the planner accurate size statistics for choosing a join strategy.
        """
        path = self.new_path()
        writer = rows.write.option("maxRecordsPerFile", _ROWS_PER_FILE)
        writer.partitionBy(*partition_by).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(escape_glob(path))
