"""Session-level helpers: materializing results, scratch folders, shipping code.

The library never changes the caller's session settings.  Materialization uses
reliable checkpoints in the folder the cluster names in ``spark.checkpoint.dir``
(or a path the caller gives), so a result survives the loss of an executor;
local checkpoints are never used.
"""

from __future__ import annotations

import os
import re
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        # A single-machine session: every task shares this host's disk.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="railtally-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "to a folder every executor can reach, or pass an explicit staging path"
    )


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Compute ``df`` once and return a DataFrame reading the stored result.

    With ``path`` (a folder that must not exist yet) the rows are written there
    as Parquet; otherwise a reliable
    checkpoint is taken.  Either way later actions do not recompute the input
    plan, which matters when it calls an outside service or samples data.
    """
    spark = df.sparkSession
    if path is not None:
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the session's checkpoint folder."""
    base = checkpoint_dir(spark)
    return "{}/railtally-{}-{}".format(base.rstrip("/"), name, uuid.uuid4().hex)


_shipped_lock = threading.Lock()
_shipped: dict[str, str] = {}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Stages that run Python on executors unpickle functions by module name; a
    package only on the driver's ``sys.path`` would not import there.  The
    package is zipped once per SparkContext and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    with _shipped_lock:
        if key in _shipped:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        folder = tempfile.mkdtemp(prefix="railtally-py-")
        archive = os.path.join(folder, "railtally.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, dirs, files in os.walk(package_dir):
                dirs[:] = [d for d in dirs if d != "__pycache__"]
                for fname in files:
                    if fname.endswith((".py", ".sql")):
                        full = os.path.join(root, fname)
                        rel = os.path.relpath(full, os.path.dirname(package_dir))
                        zf.write(full, rel)
        sc.addPyFile(archive)
        _shipped[key] = archive


_ATTEMPT = re.compile(r"^(?P<prefix>[a-z]+)=(?P<n>\d+)-(?P<token>[0-9a-f]+)$")


def attempt_name(prefix: str, n: int) -> str:
    """A new, unique folder name ``<prefix>=<n>-<token>`` for one write attempt."""
    return "{}={}-{}".format(prefix, n, uuid.uuid4().hex[:12])


def commit_attempt(spark: SparkSession, root: str, name: str) -> None:
    """Record the attempt folder ``name`` under ``root`` as complete.

    Called only after the folder's write has returned; the record is a one-line
    text file written by a single task, so readers see it whole or not at all.
    """
    record = spark.range(0, 1, 1, 1).select(F.lit(name).alias("value"))
    record.write.mode("errorifexists").text("{}/commits/{}".format(root.rstrip("/"), name))


def committed_attempts(spark: SparkSession, root: str, prefix: str) -> dict[int, str]:
    """For each number ``n``, the path of one committed ``<prefix>=<n>-<token>`` folder under ``root``.

    Attempts of the same number hold the same content, so the first by name is
    taken; attempts without a commit record (an interrupted write) are ignored.
    """
    base = root.rstrip("/")
    try:
        names = spark.read.option("recursiveFileLookup", "true").text(base + "/commits").collect()
    except AnalysisException:
        return {}
    found: dict[int, str] = {}
    for name in sorted(r.value for r in names):
        m = _ATTEMPT.match(name)
        if m and m.group("prefix") == prefix and int(m.group("n")) not in found:
            found[int(m.group("n"))] = "{}/{}".format(base, name)
    return found
