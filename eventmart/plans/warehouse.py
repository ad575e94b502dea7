"""The stored warehouse: staging, rejects and the marts, written so that every step can be retried.

Layout under ``root`` (all Parquet unless noted):

* ``stg_logs/batch_id=N``       staged rows of staging batch N
* ``rejects/batch_id=N``        rejected records of batch N (JSON)
* ``_deliveries/batch_id=N``    ids of the deliveries batch N took
* ``_assigned/batch_id=N``      stream and micro-batch that batch N was handed out to
* ``_staged/batch_id=N``        commit record of batch N, written last
* ``dim_users/load_id=L``, ``dim_actions/load_id=L``, ``fact_user_actions/load_id=L``
                                rows added by mart load L
* ``loaded_batches/load_id=L``  batches that load L recorded as loaded
* ``held_back/load_id=L``       staging rows that load L found too long for the marts
* ``_loads/load_id=L``          commit record of load L, written last
* ``versions/T/version=V``      mart table T as a repair rewrote it
* ``_versions/T/version=V``     commit record of that version: the last load it includes, written last
* ``runs/load_id=L``            what the daily run that ended with load L did

Plain Parquet has no transactions, ``UPDATE`` or identity columns, so:

* every write replaces one partition folder of its own (batch N or load L) with ``overwrite``, so a
  retry after a crash replaces the partial output instead of adding to it;
* readers see a batch or load only once its commit record exists, so they see all of a load's mart
  writes or none;
* ``is_processed`` is never rewritten in place: a row flagged false counts as loaded once a
  committed load has covered its batch.  Staged batches never change after their commit, so a
  batch is the unit of that bookkeeping.

A warehouse can sit on top of an existing set of tables (``base_dir`` holding ``stg_logs.parquet``,
``dim_users.parquet`` ...), which readers see as already committed; nothing is ever written there.
One writer at a time is assumed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart import schemas as S
from eventmart.runtime import list_dirs, path_exists
from eventmart.sources.tables import read_table

STAGED_COMMIT = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("load_ts", T.TimestampNTZType()),
        T.StructField("staged_rows", T.LongType()),
        T.StructField("rejected_rows", T.LongType()),
    ]
)
ASSIGNED = T.StructType(
    [T.StructField("stream", T.StringType()), T.StructField("epoch", T.LongType()), T.StructField("batch_id", T.LongType())]
)
DELIVERIES = T.StructType([T.StructField("delivery", T.StringType()), T.StructField("batch_id", T.LongType())])
LOAD_COMMIT = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("batches", T.ArrayType(T.LongType())),
        T.StructField("new_users", T.LongType()),
        T.StructField("new_actions", T.LongType()),
        T.StructField("new_facts", T.LongType()),
        T.StructField("max_user_key", T.LongType()),
        T.StructField("max_action_key", T.LongType()),
        T.StructField("max_fact_key", T.LongType()),
        T.StructField("null_fact_rows", T.LongType()),
        T.StructField("held_back_rows", T.LongType()),
    ]
)
REJECTS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("reject_code", T.StringType()),
        T.StructField("error_reason", T.StringType()),
        T.StructField("missing_fields", T.ArrayType(T.StringType())),
        T.StructField("raw", T.StringType()),
    ]
)


def _partition_ids(spark: SparkSession, path: str, column: str) -> list[int]:
    prefix = f"{column}="
    return sorted(int(n[len(prefix):]) for n in list_dirs(spark, path) if n.startswith(prefix))


def _with_column(schema: T.StructType, name: str) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(name, T.LongType())])


class Warehouse:
    """Staging and marts kept in ``root``, optionally layered over the tables in ``base_dir``.

    ``base_marts=False`` ignores the marts of ``base_dir`` (staging is still read from it), which is
    how a rebuild from scratch starts.  ``base_names`` maps marts to tables of ``base_dir`` with other names.
    """

    def __init__(
        self, spark: SparkSession, root: str, base_dir: str | None = None, base_marts: bool = True, base_names: dict[str, str] | None = None
    ):
        self.base_names = base_names or {}
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_dir = base_dir
        self.base_marts = base_marts and base_dir is not None

    # -- paths ---------------------------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _empty(self, schema: T.StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    # -- staging -------------------------------------------------------------------------------
    def staged_batches(self) -> list[int]:
        """Batch ids whose staging commit exists."""
        return _partition_ids(self.spark, self.path("_staged"), "batch_id")

    def _base_stg(self) -> DataFrame | None:
        return read_table(self.spark, self.base_dir, "stg_logs") if self.base_dir else None

    def next_batch_id(self) -> int:
        """An id above those of all staged batches and of all handed out to streams."""
        own = self.staged_batches() + _partition_ids(self.spark, self.path("_assigned"), "batch_id")
        base = self._base_stg()
        base_max = int(base.agg(F.max("batch_id")).first()[0] or 0) if base is not None else 0
        return max([base_max] + own) + 1

    def stream_batches(self, stream: str) -> DataFrame:
        """``epoch`` and ``batch_id`` of the micro-batches of ``stream`` (named by its checkpoint folder)."""
        if not path_exists(self.spark, self.path("_assigned")):
            return self._empty(ASSIGNED).select("epoch", "batch_id")
        rows = self.spark.read.schema(ASSIGNED).parquet(self.path("_assigned"))
        return rows.filter(F.col("stream") == stream).select("epoch", "batch_id")

    def batch_for_epoch(self, stream: str, epoch: int) -> int:
        """The staging batch of a stream's micro-batch: the same one for a retry, and nobody else's."""
        known = self.stream_batches(stream).filter(F.col("epoch") == epoch).agg(F.min("batch_id")).first()[0]
        if known is not None:
            return known
        batch_id = self.next_batch_id()
        record = self.spark.createDataFrame([(stream, epoch)], "stream string, epoch long")
        record.coalesce(1).write.mode("overwrite").parquet(f"{self.path('_assigned')}/batch_id={batch_id}")
        return batch_id

    def stg_logs(self) -> DataFrame:
        """All committed staging rows, in the ``stg_logs`` layout."""
        parts = []
        base = self._base_stg()
        if base is not None:
            parts.append(base)
        own = self.staged_batches()
        if own:
            rows = self.spark.read.schema(S.STG_LOGS).parquet(self.path("stg_logs"))
            parts.append(rows.filter(F.col("batch_id").isin(own)).select(*S.STG_LOGS.fieldNames()))
        return _union(parts, self._empty(S.STG_LOGS))

    def rejects(self) -> DataFrame:
        own = self.staged_batches()
        if not own or not path_exists(self.spark, self.path("rejects")):
            return self._empty(_with_column(REJECTS, "batch_id"))
        rows = self.spark.read.schema(_with_column(REJECTS, "batch_id")).json(self.path("rejects"))
        return rows.filter(F.col("batch_id").isin(own))

    def write_staging_batch(
        self,
        batch_id: int,
        staged: DataFrame,
        rejects: DataFrame,
        load_ts: datetime,
        deliveries: DataFrame | None = None,
    ) -> dict:
        """Write one staging batch and commit it; a retry with the same rows replaces the batch.

        ``staged`` has the ``stg_logs`` columns (extra lineage columns are kept in the files but not
        shown by ``stg_logs()``); ``rejects`` has the ``REJECTS`` columns.  Rejects are written
        only when there are some, or to replace those of an earlier attempt.  ``deliveries`` (one column ``delivery``) lists the deliveries the
        batch takes; they are written before the commit, so a committed batch has taken them.
        """
        cols = [c for c in staged.columns if c != "batch_id"]
        staged.select(*cols).write.mode("overwrite").parquet(f"{self.path('stg_logs')}/batch_id={batch_id}")
        n_staged = self.spark.read.schema(S.STG_LOGS).parquet(self.path("stg_logs")).filter(
            F.col("batch_id") == batch_id
        ).count()
        rejects = rejects.select(*REJECTS.fieldNames())
        n_rejected = rejects.count()
        if n_rejected or path_exists(self.spark, f"{self.path('rejects')}/batch_id={batch_id}"):
            rejects.write.mode("overwrite").json(f"{self.path('rejects')}/batch_id={batch_id}")
        if deliveries is not None:
            deliveries.select(F.col("delivery").cast("string")).write.mode("overwrite").parquet(
                f"{self.path('_deliveries')}/batch_id={batch_id}"
            )
        record = self.spark.createDataFrame([(batch_id, load_ts, n_staged, n_rejected)], STAGED_COMMIT)
        record.drop("batch_id").coalesce(1).write.mode("overwrite").parquet(
            f"{self.path('_staged')}/batch_id={batch_id}"
        )
        return {"batch_id": batch_id, "staged_rows": n_staged, "rejected_rows": n_rejected}

    def batch_rows(self, batch_id: int) -> DataFrame:
        """The rows written for staging batch ``batch_id``, with their lineage columns."""
        schema = T.StructType(
            list(S.STG_LOGS.fields) + [T.StructField("source", T.StringType()), T.StructField("position", T.LongType())]
        )
        return self.spark.read.schema(schema).parquet(self.path("stg_logs")).filter(F.col("batch_id") == batch_id)

    def batch_rejects(self, batch_id: int) -> DataFrame:
        """The rejects written for staging batch ``batch_id`` (none when it had none)."""
        schema = _with_column(REJECTS, "batch_id")
        if not path_exists(self.spark, f"{self.path('rejects')}/batch_id={batch_id}"):
            return self._empty(schema)
        return self.spark.read.schema(schema).json(self.path("rejects")).filter(F.col("batch_id") == batch_id)

    def staging_commits(self) -> DataFrame:
        if not self.staged_batches():
            return self._empty(STAGED_COMMIT)
        return self.spark.read.schema(STAGED_COMMIT).parquet(self.path("_staged"))

    def taken_deliveries(self) -> DataFrame:
        """Delivery ids already consumed by a committed staging batch."""
        own = self.staged_batches()
        if not own or not path_exists(self.spark, self.path("_deliveries")):
            return self._empty(DELIVERIES).select("delivery")
        rows = self.spark.read.schema(DELIVERIES).parquet(self.path("_deliveries"))
        return rows.filter(F.col("batch_id").isin(own)).select("delivery")

    # -- marts ---------------------------------------------------------------------------------
    def committed_loads(self) -> list[int]:
        return _partition_ids(self.spark, self.path("_loads"), "load_id")

    def next_load_id(self) -> int:
        return max([0] + self.committed_loads()) + 1

    def load_commits(self) -> DataFrame:
        if not self.committed_loads():
            return self._empty(LOAD_COMMIT)
        return self.spark.read.schema(LOAD_COMMIT).parquet(self.path("_loads"))

    def last_load_commit(self):
        """The commit record of the latest load (key maxima, null-key count).

        None without a load, or when a mart was rewritten since, as the record no longer describes the marts then.
        """
        loads = self.committed_loads()
        if not loads or any(self.last_version(n)[1] >= loads[-1] for n in ("dim_users", "dim_actions", "fact_user_actions")):
            return None
        return self.load_commits().filter(F.col("load_id") == loads[-1]).first()

    def covered_batches(self) -> list[int]:
        """Staging batches whose pending rows a committed load of this warehouse has loaded."""
        if not self.committed_loads():
            return []
        rows = self.load_commits().select(F.explode("batches")).distinct().collect()
        return sorted(int(r[0]) for r in rows)

    def own_rows(self, name: str, load_ids: list[int] | None = None) -> DataFrame:
        """Rows this warehouse wrote to mart ``name`` in the given (default: committed) loads."""
        schema = S.TABLE_SCHEMAS[name]
        ids = self.committed_loads() if load_ids is None else load_ids
        if not ids or not path_exists(self.spark, self.path(name)):
            return self._empty(schema)
        rows = self.spark.read.schema(_with_column(schema, "load_id")).parquet(self.path(name))
        return rows.filter(F.col("load_id").isin(ids)).select(*schema.fieldNames())

    def table(self, name: str) -> DataFrame:
        """A mart as readers see it: its last version, or else the base table, plus every load committed since."""
        parts = []
        version, included = self.last_version(name)
        if version:
            parts.append(self.spark.read.schema(S.TABLE_SCHEMAS[name]).parquet(f"{self.path('versions')}/{name}/version={version}"))
        elif self.base_marts:
            parts.append(read_table(self.spark, self.base_dir, self.base_names.get(name, name)))
        parts.append(self.own_rows(name, [load for load in self.committed_loads() if load > included]))
        return _union(parts, self._empty(S.TABLE_SCHEMAS[name]))

    def last_version(self, name: str) -> tuple[int, int]:
        """The last rewritten version of mart ``name`` and the last load that it includes; (0, -1) without one."""
        versions = _partition_ids(self.spark, f"{self.path('_versions')}/{name}", "version")
        if not versions:
            return 0, -1
        record = self.spark.read.schema("load_id long").parquet(f"{self.path('_versions')}/{name}/version={versions[-1]}")
        return versions[-1], record.first()["load_id"]

    def replace_table(self, name: str, rows: DataFrame) -> None:
        """Write mart ``name`` anew as ``rows``.

        Readers see the old rows until the commit record is written, and only the new ones from then on.  The files of older
        versions stay for readers that have begun with them.
        """
        version = self.last_version(name)[0] + 1
        included = max([0] + self.committed_loads())
        rows.select(*S.TABLE_SCHEMAS[name].fieldNames()).write.mode("overwrite").parquet(f"{self.path('versions')}/{name}/version={version}")
        record = self.spark.createDataFrame([(included,)], "load_id long").coalesce(1)
        record.write.mode("overwrite").parquet(f"{self.path('_versions')}/{name}/version={version}")

    def held_back(self) -> DataFrame:
        """Rows that committed loads held back because a value is too long for the marts, with their ``load_id``."""
        schema = _with_column(S.STG_LOGS, "load_id")
        loads = self.committed_loads()
        if not loads or not path_exists(self.spark, self.path("held_back")):
            return self._empty(schema)
        return self.spark.read.schema(schema).parquet(self.path("held_back")).filter(F.col("load_id").isin(loads))

    def write_held_back(self, load_id: int, rows: DataFrame) -> int:
        """Write the rows that load ``load_id`` holds back, and count them; a retry replaces them."""
        path = f"{self.path('held_back')}/load_id={load_id}"
        rows.select(*S.STG_LOGS.fieldNames()).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(S.STG_LOGS).parquet(path).count()

    def record_run(self, load_id: int, report: dict, schema: str) -> None:
        """Record what a daily run did, under the load that ended it."""
        record = self.spark.createDataFrame([report], schema).coalesce(1)
        record.write.mode("overwrite").parquet(f"{self.path('runs')}/load_id={load_id}")

    def runs(self, schema: str) -> DataFrame:
        """The recorded daily runs."""
        if not path_exists(self.spark, self.path("runs")):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(self.path("runs"))
        return rows.drop("load_id")

    def write_load_part(self, load_id: int, name: str, rows: DataFrame) -> None:
        """Write load ``load_id``'s rows of mart ``name``; a retry replaces them."""
        cols = S.TABLE_SCHEMAS[name].fieldNames()
        rows.select(*cols).write.mode("overwrite").parquet(f"{self.path(name)}/load_id={load_id}")

    def commit_load(self, load_id: int, loaded_at: datetime, batches: list[int], counts: dict) -> None:
        """Record load ``load_id`` as complete; from now on readers see its rows."""
        fields = ["new_users", "new_actions", "new_facts", "max_user_key", "max_action_key", "max_fact_key", "null_fact_rows", "held_back_rows"]
        record = self.spark.createDataFrame(
            [(load_id, loaded_at, batches, *[int(counts.get(f, 0)) for f in fields])], LOAD_COMMIT
        )
        record.drop("load_id").coalesce(1).write.mode("overwrite").parquet(f"{self.path('_loads')}/load_id={load_id}")

    def unloaded_pending(self) -> DataFrame:
        """Staging rows flagged false whose batch no committed load of this warehouse covered."""
        covered = self.covered_batches()
        rows = self.stg_logs().filter(F.col("is_processed").eqNullSafe(False))
        return rows.filter(~F.col("batch_id").isin(covered)) if covered else rows


def _union(parts: list[DataFrame], empty: DataFrame) -> DataFrame:
    if not parts:
        return empty
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
