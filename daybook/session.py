"""Session helpers: where jobs keep their tables, checkpoints and staging data.

Jobs never invent machine-local folders.  Lineage cuts and streaming
checkpoints live under the folder the cluster names in ``spark.checkpoint.dir``;
tables written by the ready-made jobs live under ``daybook.workspace`` or,
when that is unset, the session's warehouse directory.
"""

from __future__ import annotations

import hashlib
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import SparkSession

WORKSPACE_CONF = "daybook.workspace"
#: Folders made so far in each open ``temporary_tables`` block.
_made: ContextVar[tuple[list[str], ...]] = ContextVar("made", default=())


def local_session(app_name: str = "daybook", cores: str = "*", conf: dict[str, str] | None = None) -> SparkSession:
    """A local session with settings suited to small inputs (tests, laptops).

    Extra settings come from ``conf``.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


MIB = 1024 * 1024


def scale_settings(input_bytes: int | None = None, partition_bytes: int = 256 * MIB) -> dict[str, str]:
    """Session settings for large inputs, sized from the bytes a job reads.

    Shuffle partitions start at about one per ``partition_bytes`` of input
    (adaptive execution then merges small ones and splits skewed join
    partitions); scans split files into ``partition_bytes`` pieces; broadcasts
    chosen by Spark stay small; streaming state lives in RocksDB, off the heap.
    Set these when the session starts (``SparkSession.builder.config``) or
    at run time with ``apply_settings``.
    """
    shuffle = 2000 if input_bytes is None else max(200, input_bytes // partition_bytes)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MIB),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set each runtime-modifiable setting on the session."""
    for key, value in settings.items():
        spark.conf.set(key, value)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Plan the queries of the block with one setting changed, and restore it afterwards."""
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a directory set on the context).  Only
    when neither is set does it fall back to ``<warehouse>/_checkpoints`` and
    register that with the context.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def workspace_root(spark: SparkSession) -> str:
    """Folder under which the ready-made jobs write their tables."""
    root = spark.conf.get(WORKSPACE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + "/daybook"


def dataset_key(tables_dir: str, version: str = "") -> str:
    """Short stable key for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(f"{tables_dir.rstrip('/')}{version}".encode()).hexdigest()[:12]


def content_version(spark: SparkSession, tables_dir: str) -> str:
    """Names, sizes and times of the files under ``tables_dir``; changes when a table there is replaced."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables_dir)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
    seen = hashlib.sha1()
    found = []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    seen.update("\n".join(sorted(found)).encode())
    return seen.hexdigest()


def table_path(spark: SparkSession, tables_dir: str, name: str, follows_arrivals: bool = False) -> str:
    """Location of the job table ``name`` built from ``tables_dir``.

    It stays the same as long as the input files do, so a rerun replaces its
    own table and new contents never meet results of old ones.  With
    ``follows_arrivals`` it stays the same whatever arrives in the folder.
    """
    version = "" if follows_arrivals else content_version(spark, tables_dir)
    return f"{workspace_root(spark)}/{dataset_key(tables_dir, version)}/{name}"


def stream_checkpoint(spark: SparkSession, target: str) -> str:
    """Streaming checkpoint location for the query that writes ``target``.

    The location is recorded in ``<target>/_stream_checkpoint`` (hidden from
    table readers) the first time, and read back afterwards, so progress
    always belongs to the table it describes: the same table resumes where it
    stopped, and a new or re-created table starts from the beginning instead
    of inheriting the progress of a table that no longer exists.
    """
    from daybook.sources.tables import path_exists

    marker = f"{target.rstrip('/')}/_stream_checkpoint"
    if path_exists(spark, marker):
        return spark.read.text(marker).first()[0]
    location = f"{checkpoint_root(spark)}/daybook/streams/{uuid.uuid4().hex}"
    spark.createDataFrame([(location,)], "value string").coalesce(1).write.mode("overwrite").text(marker)
    return location


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root (staging, scratch tables).

    It stays until the end of the ``temporary_tables`` block that it is made in.
    """
    path = f"{checkpoint_root(spark)}/daybook/scratch/{name}-{uuid.uuid4().hex}"
    for made in _made.get():
        made.append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that jobs keep between their steps, at the end of the block.

    A job's result is lazy and may read such tables, so write it inside the block.
    """
    from daybook.sources.tables import remove_own_path

    made: list[str] = []
    token = _made.set((*_made.get(), made))
    try:
        yield
    finally:
        _made.reset(token)
        for path in made:
            remove_own_path(spark, path)


def cut_lineage(df):
    """Write ``df`` into the shared checkpoint folder and continue from the stored copy.

    The copy survives the loss of executors, and as a table it tells the
    planner its real size.
    """
    path = fresh_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def share_code(spark: SparkSession) -> None:
    """Send this package to the executors, once a session, for jobs that run Python there."""
    context = spark.sparkContext
    if not any(Path(name).name == "daybook_code.zip" for name in context._python_includes):
        package = Path(__file__).parent
        archive = Path(tempfile.mkdtemp(prefix="daybook-code-")) / "daybook_code"
        context.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))
