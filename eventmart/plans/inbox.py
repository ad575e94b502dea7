"""The daily run over an inbox of JSON-array files.

Files land in a folder per day.  A run stages the files of one folder as one new batch, moves them to the archive, loads
everything pending into the marts and records what it did.  Each file is staged once: the committed batch lists its
files, so a run that stopped before moving them only has to move them.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from eventmart import schemas as S
from eventmart.plans.loads import load_marts
from eventmart.plans.staging import stage_files
from eventmart.plans.warehouse import Warehouse
from eventmart.runtime import move_files
from eventmart.sources.deliveries import read_inbox_arrays

RUN = (
    "run_date date, files long, malformed_files long, records long, staged long, rejected long, held_back long, "
    "new_users long, new_actions long, facts long"
)


def run_inbox_day(wh: Warehouse, inbox: str, folder: str, archive: str, run_date: date, run_ts: datetime) -> dict:
    """Stage the files of ``inbox``/``folder``, then load what is pending; returns the run's record.

    A folder that is missing or empty stages nothing, and the load still runs.  ``malformed_files`` are no JSON array;
    ``records`` are the elements of the others, staged or rejected.  A failure in staging is raised before the load.
    """
    files = read_inbox_arrays(wh.spark, f"{inbox}/{folder}")
    taken = F.col("file_id") == F.col("delivery")
    fresh = files.join(wh.taken_deliveries(), taken, "left_anti")
    counts = dict.fromkeys(("files", "malformed_files", "records", "staged", "rejected"), 0)
    if not fresh.isEmpty():
        run = stage_files(wh, fresh, wh.next_batch_id(), run_ts)
        malformed = run.rejects.where(F.col("reject_code") == S.MALFORMED_FILE).count()
        staged, rejected = run.counts["staged_rows"], run.counts["rejected_rows"] - malformed
        counts = {"files": fresh.count(), "malformed_files": malformed, "records": staged + rejected, "staged": staged, "rejected": rejected}
    done = files.join(wh.taken_deliveries(), taken, "left_semi").select("file_path")
    names = (row["file_path"] for row in done.toLocalIterator())  # those of one day's files
    move_files(wh.spark, names, inbox, archive)
    loaded = load_marts(wh, run_ts).report
    report = {"run_date": run_date, **counts, "held_back": loaded["held_back_rows"]}
    report |= {"new_users": loaded["new_users"], "new_actions": loaded["new_actions"], "facts": loaded["new_facts"]}
    wh.record_run(loaded["load_id"], report, RUN)
    return report
