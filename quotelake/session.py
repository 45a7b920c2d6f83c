"""Session-level settings the jobs rely on.

Jobs that write (landing documents, bronze and silver tables, rewritten
tables) need a folder every executor can reach. On a cluster that is the
shared folder named by `spark.checkpoint.dir`; the jobs read it from the
session. Only a local session without that setting gets a private temporary
folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "")
    return master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Raises on a cluster session that names none, instead of silently writing
    to one machine's disk.
    """
    try:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
    except Exception:
        # Spark Connect: only the session configuration is visible.
        sc, current = None, None
    root = current or spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if root:
        if sc is not None and not current:
            sc.setCheckpointDir(root)
            return sc.getCheckpointDir() or root
        return root
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="quotelake-")
    spark.conf.set(CHECKPOINT_DIR_CONF, root)
    if sc is not None:
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    return root


def shuffle_partitions(spark: SparkSession, default: int = 200) -> int:
    """The session's shuffle partition count, or `default` when it is not a number."""
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", str(default))))
    except ValueError:
        return default


def local_path(path: str) -> str:
    """Strip a `file:` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    return path


def qualify(spark: SparkSession, path: str) -> str:
    """`path` as a full URI, the way Spark's own readers and writers resolve it.

    A path without a scheme lies on the cluster's default file system, which
    need not be the local disk.
    """
    if "://" in path:
        return path
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    plain = hadoop.Path(path)
    store = plain.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = store.makeQualified(plain).toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and "://" not in uri else uri


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the shared checkpoint root for one run."""
    return f"{qualify(spark, checkpoint_root(spark)).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def filesystem(path: str):
    """The pyarrow file system of `path` and the path within it.

    Spark names S3 stores `s3a://` (or `s3n://`); pyarrow names them `s3://`.
    """
    from pyarrow import fs

    scheme, found, rest = path.partition("://")
    if found and scheme != "file":
        return fs.FileSystem.from_uri(f"s3://{rest}" if scheme in ("s3a", "s3n") else path)
    return fs.LocalFileSystem(), os.path.abspath(local_path(path))


def exists(path: str) -> bool:
    """Whether a file or folder exists, on any file system pyarrow knows."""
    from pyarrow import fs

    store, inner = filesystem(path)
    return store.get_file_info(inner).type != fs.FileType.NotFound


def children(path: str) -> list[str]:
    """Names directly inside a folder; empty when it does not exist."""
    from pyarrow import fs

    store, inner = filesystem(path)
    if store.get_file_info(inner).type != fs.FileType.Directory:
        return []
    return [info.base_name for info in store.get_file_info(fs.FileSelector(inner))]


def make_dirs(path: str) -> None:
    store, inner = filesystem(path)
    store.create_dir(inner, recursive=True)


def read_text(path: str) -> str:
    store, inner = filesystem(path)
    with store.open_input_stream(inner) as fh:
        return fh.read().decode("utf-8")


def publish(store, path: str, data) -> None:
    """Write one file of bytes (or a buffer of them) so that it appears whole, replacing any older one.

    An object store publishes a whole object on a single write; elsewhere the file
    is written beside its place and then renamed.
    """
    folder, name = path.rsplit("/", 1)
    store.create_dir(folder, recursive=True)
    staging = path if store.type_name in ("s3", "gcs", "abfs") else f"{folder}/.{uuid.uuid4().hex}.tmp"
    with store.open_output_stream(staging) as out:
        out.write(data)
    if staging != path:
        store.move(staging, path)


def write_text(path: str, text: str) -> None:
    store, inner = filesystem(path)
    publish(store, inner, text.encode("utf-8"))


def file_sizes(path: str, suffix: str) -> list[int]:
    """Bytes of each file below a folder whose name ends with `suffix`."""
    from pyarrow import fs

    store, inner = filesystem(path)
    return [f.size for f in store.get_file_info(fs.FileSelector(inner, recursive=True)) if f.is_file and f.path.endswith(suffix)]
