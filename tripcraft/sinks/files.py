"""File sinks.

Reports are small aggregates and are written as one CSV file each. Trip-level
data is written in parallel: partitioned Parquet with a row cap per file, so
no single task or file has to hold a month of trips.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.session import checkpoint_root

def _mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def write_report_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """One CSV part file with a header row, rows in the DataFrame's order.

    Refuses an existing ``path`` unless ``replace``. Only for small reports:
    the final file is written by one task.
    """
    df.coalesce(1).write.mode(_mode(replace)).option("header", True).csv(path)


def write_counts_tsv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Lines of key, tab, count in the DataFrame's order, no header, one file."""
    (df.coalesce(1).write.mode(_mode(replace))
     .options(sep="\t", header=False, ignoreTrailingWhiteSpace=False, ignoreLeadingWhiteSpace=False)
     .csv(path))


def write_bike_clean_text(text: DataFrame, path: str, replace: bool = False,
                          single_file: bool = True) -> None:
    """Write cleaned bike lines (one string column) sorted.

    All tasks sort, each its own range. With ``single_file`` the sorted ranges are
    checkpointed and one task writes them out in order. Pass ``single_file=False``
    to keep one sorted file per range, which avoids the single writing task.
    """
    column = text.columns[0]
    # The row id breaks ties so the range partitioner can split a long run of
    # equal lines over several tasks; equal lines are identical, so the written
    # order is the same.
    ordered = (text.select(text[column].alias("value"), F.monotonically_increasing_id().alias("_tie"))
               .orderBy("value", "_tie").select("value"))
    if single_file:
        checkpoint_root(text.sparkSession)
        ordered = ordered.checkpoint().coalesce(1)
    ordered.write.mode(_mode(replace)).text(path)


# Default row cap per written trip file: large enough to avoid a flood of small
# files, small enough to keep files around a hundred megabytes.
DEFAULT_MAX_ROWS = 1_000_000


def write_trips_parquet(df: DataFrame, path: str, max_rows: int = DEFAULT_MAX_ROWS,
                        partition_by: Sequence[str] = ("year", "month"),
                        replace: bool = False) -> None:
    """Partitioned Parquet with at most ``max_rows`` rows per file.

    Each task writes its own rows into the partitions they belong to, so there
    is no shuffle and a busy month is spread over many tasks and files.
    With ``replace``, only the partitions present in ``df`` are replaced.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be positive")
    writer = df.write.option("maxRecordsPerFile", max_rows).partitionBy(*partition_by)
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("errorifexists")
    writer.parquet(path)


def preview(df: DataFrame, n: int = 5, truncate: bool = False, label: str | None = None) -> None:
    """Print the first ``n`` rows; only ``n`` rows reach the driver."""
    if label:
        print(f"== {label}")
    df.show(n, truncate=truncate)


def file_system(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` in full, and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(found), fs


def _move(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def output_folder(spark: SparkSession, root: str, replace: bool = False) -> Iterator[str]:
    """A new folder to write to, which becomes ``root`` if the block ends without an error.

    So ``root`` holds all outputs of one finished run or does not exist, and a
    failed run can simply be repeated. An existing ``root`` is refused unless
    ``replace`` is set; it is then kept beside the new one as
    ``_<name>-replaced-<id>``. What a failed run wrote is removed.
    """
    target, fs = file_system(spark, root)
    if fs.exists(target) and not replace:
        raise FileExistsError(f"{root} exists; pass replace=True to put a new one in its place")
    beside = lambda word: file_system(spark, f"{target.getParent()}/_{target.getName()}-{word}-{run}")[0]
    run = uuid.uuid4().hex[:12]
    staged, old = beside("unfinished"), beside("replaced")
    try:
        yield staged.toString()
        fs.create(file_system(spark, f"{staged}/_SUCCESS")[0], True).close()
        if replace and fs.exists(target):
            _move(fs, target, old)
        elif fs.exists(target):
            raise FileExistsError(f"{root} was written by another job in the meantime")
        try:
            _move(fs, staged, target)
        except Exception:
            if fs.exists(old):
                _move(fs, old, target)
            raise
    except BaseException:
        fs.delete(staged, True)
        raise


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` as Parquet to ``path``, all of it or nothing; False if ``path`` is there already."""
    target, fs = file_system(df.sparkSession, path)
    if fs.exists(target):
        return False
    with output_folder(df.sparkSession, path) as staged:
        df.write.parquet(staged)
    return True
