"""Session helpers: shared scratch folders and Hadoop file-system access.

Jobs that need somewhere to put intermediate output (stream sinks, checkpoints,
snapshot tables) take a folder under the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster names shared storage every
executor can reach. Only a local-mode session without that setting gets a
fresh local folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "tallyho", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def session_with(spark: SparkSession, **conf: object) -> SparkSession:
    """A new session with the settings of ``spark``, but for those in ``conf`` (dots as in Spark's names)."""
    session = spark.newSession()
    for key, value in (spark.conf.getAll | conf).items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def file_ranges(spark: SparkSession, size: int) -> SparkSession:
    """A session whose file scans give each task ``size`` bytes, however many tasks could run at once."""
    settings = {"maxPartitionBytes": size, "minPartitionNum": 1, "openCostInBytes": 0}
    return session_with(spark, **{f"spark.sql.files.{k}": v for k, v in settings.items()})


def stateful_session(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` whose streams keep their state on disk (RocksDB) instead of in executor memory.

    A stream must be resumed on the kind of store that it was started on.
    """
    provider = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    return session_with(spark, **{"spark.sql.streaming.stateStore.providerClass": provider})


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate output: the session's checkpoint dir.

    A local-mode session without one gets a new local folder, set as its
    checkpoint dir so later calls share it. A cluster session without one is
    an error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or object storage) before running this job"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the scratch root, named by ``label``."""
    return f"{scratch_root(spark)}/tallyho/{label}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a regular file."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def has_entries(spark: SparkSession, path: str, hidden: bool = True) -> bool:
    """Whether folder ``path`` exists and holds anything, or anything but ``hidden`` (``_`` or ``.``) names.

    Entries are fetched page by page, so a folder of millions of files costs one page.
    """
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return False
    entries = fs.listStatusIterator(hpath)
    while entries.hasNext():
        if hidden or not entries.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (none if absent), for folders known to hold few."""
    fs, hpath = _hadoop_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path`` in one step: readers see all of it or no file. An existing file is an error."""
    jvm, written = spark.sparkContext._jvm, f"{path}.{uuid.uuid4().hex}.tmp"
    fs, source = _hadoop_path(spark, written)
    out = fs.create(source, False)
    out.write(text.encode())
    out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    never_replace = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        context.rename(fs.makeQualified(source), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path)), never_replace)
    except Exception as error:
        fs.delete(source, False)
        if "FileAlreadyExistsException" in str(error):
            raise FileExistsError(path) from None
        raise
