"""Shared plumbing of the Structured Streaming jobs.

Each job reads a landing folder as a file stream with a declared schema and
handles every micro-batch in ``foreachBatch``.  The stream checkpoint records
which batches are done.  A batch updates the job's tables under its batch id
(see ``buckets``), so one that is replayed after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pathoflow.sources.curated import default_state_root, path_key
from pathoflow.sources.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a stream of appended files.

    A table landed as a folder is streamed as that folder; a single landed
    file is streamed through its parent folder with a file-name filter.
    """
    path = table_path(data_dir, name)
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())


def state_dir(spark: SparkSession, job: str, data_dir: str, root: str | None = None) -> str:
    """Folder of one job's checkpoint and tables, keyed by its input."""
    base = (root or default_state_root(spark)).rstrip("/")
    return f"{base}/{job}/{path_key(data_dir)}/buckets"


def run_until_caught_up(stream: DataFrame, checkpoint: str,
                        handle: Callable[[DataFrame, int], None], name: str) -> None:
    """Process everything available now, batch by batch, then stop.

    Restarting with the same checkpoint resumes after the last committed
    batch; a batch interrupted mid-way runs again with the same id.
    """
    query = (stream.writeStream.queryName(name)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handle)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
