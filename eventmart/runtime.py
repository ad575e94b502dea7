"""Session helpers: the shared work folder, file-system checks and size-checked broadcasts.

Jobs that need to cut lineage or keep intermediate results write them under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never to a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A side is broadcast only when it is known to hold at most this many rows; beyond it the join is
# left to a shuffle (and to adaptive execution, which can still switch at run time).
BROADCAST_ROW_LIMIT = 2_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch space.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a local
    session without one gets a fresh temporary folder, which is what tests use.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="eventmart-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the rows an earlier step saw (sampled range bounds,
    partition ids), and so that a lost executor does not force a recomputation from the source.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomic rename on file systems that support it (HDFS, local); used as a commit step."""
    p_src, fs = _hadoop_path(spark, src)
    p_dst, _ = _hadoop_path(spark, dst)
    return bool(fs.rename(p_src, p_dst))


def empty_files(spark: SparkSession, path: str) -> list[tuple[str, datetime]]:
    """Files without content below ``path``, which Spark's readers pass over, and when they were written."""
    p, fs = _hadoop_path(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        if status.getLen() == 0 and status.getPath().getName()[0] not in "._":
            written = datetime(1970, 1, 1) + timedelta(milliseconds=status.getModificationTime())
            found.append((status.getPath().toString(), written))
    return found


def move_files(spark: SparkSession, files: Iterable[str], root: str, target_root: str) -> None:
    """Move files from somewhere below ``root`` to the same places below ``target_root``.

    A name that is taken there gets a number.  A file that is gone already was moved by an earlier attempt.
    What the files have in common is looked up once, as a folder may hold very many.
    """
    base, fs = _hadoop_path(spark, root)
    path, folders = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, set()
    above = fs.makeQualified(base).toString().rstrip("/") + "/"
    for src in files:
        source = path(src)
        if not fs.exists(source):
            continue
        if not src.startswith(above):
            src = fs.makeQualified(source).toString()
        place, n = f"{target_root}/{src.removeprefix(above)}", 0
        folder = place.rsplit("/", 1)[0]
        if folder not in folders:
            fs.mkdirs(path(folder))
            folders.add(folder)
        target = path(place)
        while fs.exists(target):
            n += 1
            target = path(f"{place}.{n}")
        if not fs.rename(source, target):
            raise OSError(f"cannot move {src} to {target.toString()}")


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is at most ``max_rows``.

    ``known_rows`` skips the count when the caller already knows it.  Above the limit the
    DataFrame is returned unchanged, so the join shuffles.
    """
    n = known_rows if known_rows is not None else df.count()
    return F.broadcast(df) if n <= max_rows else df


def lit_ntz(value) -> Column:
    """A zone-less timestamp literal (``datetime`` or ISO text)."""
    return F.lit(str(value)).cast("timestamp_ntz")


def fence(df: DataFrame) -> DataFrame:
    """Return ``df`` behind a one-row ``inline`` so later filters stay above it.

    Catalyst pushes a filter below a projection by copying the projected expressions into the
    condition.  For the JSON classification that means re-parsing every record inside each filter,
    and the copied conditions grow with every projection they cross.  A filter on a generator's
    output is never pushed below the generator, so this keeps each record parsed once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than the cluster has cores.

    Per-row work such as JSON parsing is CPU-bound; a small input stored as one row group would
    otherwise run on one or two cores.  Large inputs arrive in many splits and pass through
    unchanged, so this never adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
