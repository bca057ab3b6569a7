"""Writing and reading the curated tables.

Tables are published as a set: every table of one run is first written in
full under ``<root>/<table>/run=<id>``, a folder of the run's own, and only
when all of them are written does a small commit record land in
``<root>/_commits``.  Readers resolve a table through the newest commit, so
a failed or interrupted run replaces nothing, and a later run starts afresh.

Runs can publish at the same time.  A run takes the next free commit number when
its tables are complete, by a rename that fails if another run took that number
first; it then takes the next one.  Of two rebuilds of one set of tables, the
later commit stands as a whole.  A result that was made from a published table
can instead insist that the table has not changed since.  The root can be any
shared file system the cluster reads.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathoflow.session import checkpoint_root

COMMITS = "_commits"
#: Tables of one job that are written at the same time.
TABLES_AT_ONCE = 4


class PublishConflict(RuntimeError):
    """A table changed while a result that builds on it was computed.

    ``run_id`` names the finished tables; ``commit`` can still publish them.
    """

    def __init__(self, tables: list[str], run_id: str):
        super().__init__(f"published by another run in the meantime: {', '.join(tables)}")
        self.tables, self.run_id = tables, run_id


def default_output_root(spark: SparkSession) -> str:
    """Curated tables live in the session's warehouse folder by default."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/pathoflow"


def default_state_root(spark: SparkSession) -> str:
    """Folder for recoverable state: ``spark.checkpoint.dir``, else Spark's
    default stream checkpoint location, else the warehouse folder."""
    root = checkpoint_root(spark, required=False)
    if not root:
        root = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if not root:
        root = default_output_root(spark) + "/_state"
    return root.rstrip("/")


def path_key(*parts) -> str:
    """Short stable folder name for a combination of inputs and parameters."""
    return hashlib.sha256("\x1f".join(str(p) for p in parts).encode()).hexdigest()[:16]


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)


def _take_name(spark: SparkSession, written: str, name: str) -> bool:
    """Rename a folder; false if the new name is taken, also by a run at the same moment.

    Local file systems look for the new name before they rename.  If another run
    takes it in between, they move the folder into the other one instead.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    source, target = hadoop.Path(written), hadoop.Path(name)
    files = hadoop.FileContext.getFileContext(source.toUri(), spark._jsc.hadoopConfiguration())
    files.mkdir(target.getParent(), hadoop.permission.FsPermission.getDirDefault(), True)
    options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        files.rename(source, target, options)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
            raise
        return False
    return not files.util().exists(hadoop.Path(target, source.getName()))


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    path = f"{root}/{COMMITS}"
    if not _path_exists(spark, path):
        return None
    return spark.read.schema("seq LONG, run_id STRING, table_name STRING, rows LONG").json(path)


def versions(spark: SparkSession, root: str) -> dict[str, str]:
    """The run that published the current version of each table."""
    commits = _commits(spark, root)
    if commits is None:
        return {}
    return dict(commits.groupBy("table_name").agg(F.max_by("run_id", "seq")).collect())


def publish(spark: SparkSession, tables: dict[str, DataFrame], root: str,
            builds_on: dict[str, str | None] | None = None) -> DataFrame:
    """Write every table, then commit them together; returns (table_name, rows).

    If any table fails to compute or write, no commit is recorded and readers
    keep the previous set.  ``builds_on`` names the version, from ``versions``,
    of each table that must not have changed (None: not published yet).
    """
    run_id = uuid4().hex
    with ThreadPoolExecutor(TABLES_AT_ONCE) as writers:
        written = [writers.submit(df.write.parquet, f"{root}/{name}/run={run_id}") for name, df in tables.items()]
    for table in written:
        table.result()
    return commit(spark, list(tables), root, run_id, builds_on)


def commit(spark: SparkSession, tables: list[str], root: str, run_id: str,
           builds_on: dict[str, str | None] | None = None) -> DataFrame:
    """Make the tables that run ``run_id`` has written the current ones, all at once."""
    counts = [(name, spark.read.parquet(f"{root}/{name}/run={run_id}").count()) for name in tables]
    while True:
        prior = _commits(spark, root)
        seq = 1 + ((prior.agg(F.max("seq")).first()[0] if prior is not None else None) or 0)
        now = versions(spark, root) if builds_on else {}
        changed = [name for name, version in (builds_on or {}).items() if now.get(name) != version]
        if changed:
            raise PublishConflict(changed, run_id)
        record = spark.createDataFrame([(seq, run_id, n, c) for n, c in counts],
                                       "seq LONG, run_id STRING, table_name STRING, rows LONG")
        # Readers pass over names with an underscore, should the record end up in another run's.
        written = f"{root}/_pending/run={run_id}-{seq}/_{run_id}-{seq}"
        record.coalesce(1).write.mode("overwrite").json(written)
        if _take_name(spark, written, f"{root}/{COMMITS}/seq={seq:012d}"):
            return spark.createDataFrame(counts, "table_name STRING, rows LONG")


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The committed version of one curated table."""
    commits = _commits(spark, root)
    if commits is None:
        raise LookupError(f"no committed tables under {root}")
    row = (commits.filter(F.col("table_name") == name)
           .orderBy(F.col("seq").desc()).select("run_id").first())
    if row is None:
        raise LookupError(f"table {name!r} was never committed under {root}")
    return spark.read.parquet(f"{root}/{name}/run={row['run_id']}")
