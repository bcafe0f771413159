"""Session settings and the shared working folder.

Jobs that must cut lineage or keep intermediate tables write them under the
folder the cluster names in ``spark.checkpoint.dir``. That folder is expected to
be shared storage (HDFS, an object store) so that results survive the loss of
an executor. Nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings the library relies on. AQE re-plans joins and aggregations from
# runtime sizes, splits skewed join partitions and coalesces small shuffle
# partitions; the broadcast threshold is the size check that decides when a
# dimension is small enough to ship to every task.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
}


# Settings fixed when a session starts; the web UI stays off unless asked for.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * 1024 * 1024,
                           minimum: int = 8) -> int:
    """A starting shuffle partition count for ``input_bytes`` of input.

    Adaptive execution coalesces partitions that turn out small, so the
    count is an upper bound: aim at ``target_bytes`` per partition of input,
    which keeps each reducer's share within executor memory at any scale
    (100 TB of input gives about 400,000).
    """
    return max(minimum, -(-input_bytes // target_bytes))


def build_session(master: str | None = None, app_name: str = "cabstar",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder named by ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint folder when the setting was made
    with ``SparkContext.setCheckpointDir``. Raises if there is none:
    intermediate tables must live on storage every executor can reach.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        # set on the running context with SparkContext.setCheckpointDir
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs "
            "that keep intermediate tables")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if the context has no
    checkpoint folder yet (the setting may have been made after start-up)."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")


def hadoop_fs(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path objects for ``path`` (any Hadoop URI)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file, replacing an existing one."""
    fs, jpath = hadoop_fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def file_signature(spark: SparkSession, path: str) -> str:
    """File count, total size, latest modification time and an order-free
    digest of (name, size, time) over every file under ``path``.

    Used to tell whether an input changed since a derived table was built. A
    single file needs one metadata call; for a folder, Spark lists the files
    (in parallel for large folder trees) and the digest is a sum of per-file
    hashes, so nothing is looped over on the driver and no file content is
    read.
    """
    fs, jpath = hadoop_fs(spark, path)
    status = fs.getFileStatus(jpath)
    if status.isFile():
        return (f"1 files, {status.getLen()} bytes, latest {status.getModificationTime()}, "
                f"file {status.getPath().toString()}")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(path).select("path", "length", "modificationTime"))
    row = files.agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"),
        F.max(F.unix_micros("modificationTime")).alias("latest"),
        F.coalesce(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")),
                   F.lit(0)).alias("digest")).first()
    return f"{row.files} files, {row.bytes} bytes, latest {row.latest}, digest {row.digest}"


def list_subfolders(spark: SparkSession, root: str) -> list[str]:
    """Names of the direct sub-folders of ``root``, skipping hidden ones."""
    fs, jpath = hadoop_fs(spark, root)
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def has_data_files(spark: SparkSession, folder: str, suffix: str = ".parquet") -> bool:
    fs, jpath = hadoop_fs(spark, folder)
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        status = files.next()
        name = status.getPath().getName()
        if name.endswith(suffix) and not name.startswith(("_", ".")):
            return True
    return False
