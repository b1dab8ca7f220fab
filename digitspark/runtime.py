"""Session helpers: working folders, shipping the package to executors, file markers.

Jobs that write intermediate tables (checkpoints, stream state, quarantine
tables) put them under the folder the cluster names in ``spark.checkpoint.dir``.
Only when a session has none (a laptop or a unit test) is a private folder
created and registered as the session's checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
import zipfile

from pyarrow import fs as pafs
from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()

# Settings a deployment should carry; the jobs rely on AQE for skewed joins and
# for coalescing small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs are tuned for (all are session-settable)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). If the
    session has neither, creates a private folder and registers it on a local master, and
    fails on any other: executors would each write to a disk of their own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="digitspark-")
        if context is not None:
            context.setCheckpointDir(root)
        else:
            spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a Spark Connect session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def tasks_at_once(spark: SparkSession) -> int:
    """Tasks that are sure to run at the same time, as a barrier stage needs; 0 if that is unknown."""
    context = _context(spark)
    if context is None or spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true" or spark.conf.get("spark.default.parallelism", None):
        return 0
    return context.defaultParallelism


def folder_name(text: str) -> str:
    """A folder name for any text: its plain characters for readers, and a hash so that no two texts share one."""
    return f"{re.sub('[^A-Za-z0-9.-]+', '_', text)[:100]}-{hashlib.md5(text.encode()).hexdigest()[:12]}"


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/digitspark/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make ``digitspark`` importable on executors (once per Spark context).

    Functions passed to ``mapInArrow`` and Python data sources are pickled by
    reference, so executors must be able to import this package.
    """
    sc = _context(spark)
    key = sc.applicationId if sc is not None else f"connect-{spark.session_id}"
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zip_dir = tempfile.mkdtemp(prefix="digitspark-pkg-")
    zip_path = os.path.join(zip_dir, "digitspark.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    if sc is not None:
        sc.addPyFile(zip_path)
    else:
        spark.addArtifacts(zip_path, pyfile=True)
    _SHIPPED.add(key)


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """A pyarrow file system and path for a local path or a URI."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), os.path.abspath(uri)
    return pafs.FileSystem.from_uri(uri)


def write_marker(folder: str, name: str) -> None:
    """Create an empty marker file ``name`` inside ``folder``."""
    fsys, path = filesystem(folder)
    with fsys.open_output_stream(f"{path}/{name}") as out:
        out.write(b"")


def exists(path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    fsys, p = filesystem(path)
    return fsys.get_file_info(p).type != pafs.FileType.NotFound


def list_dirs(folder: str) -> list[str]:
    """Names of the sub-folders of ``folder`` (empty when it does not exist)."""
    fsys, p = filesystem(folder)
    if fsys.get_file_info(p).type != pafs.FileType.Directory:
        return []
    infos = fsys.get_file_info(pafs.FileSelector(p, recursive=False))
    return sorted(i.base_name for i in infos if i.type == pafs.FileType.Directory)
