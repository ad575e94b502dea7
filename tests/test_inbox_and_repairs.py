"""The daily run over an inbox of files, and repairs of stored marts."""

import json
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest
from helpers import assert_same_rows, duck
from pyspark.sql import functions as F

from eventmart.operators.keys import assign_dense_keys, max_key
from eventmart.plans import repairs
from eventmart.plans.inbox import RUN, run_inbox_day
from eventmart.plans.loads import load_marts
from eventmart.plans.warehouse import Warehouse
from eventmart.runtime import move_files
from eventmart.sources.tables import read_table

T0 = datetime(2025, 7, 3, 3)


def _record(user, when="2025-06-01T10:00:00", **more) -> dict:
    return {"user_id": user, "action_type": "click", "timestamp": when, **more}


def test_daily_runs(spark, scratch):
    # Made-up deliveries: good, bad and too long records, and files that are no array.
    inbox, archive, day = Path(scratch) / "inbox", Path(scratch) / "archive", date(2025, 6, 1)
    folder = inbox / "2025-06-01" / "morning"
    folder.mkdir(parents=True)
    (folder / "a.json").write_text(json.dumps([_record("ann"), _record("bob"), _record("ann", "never"), {"user_id": 0}]))
    (folder / "b.json").write_text('[{"a": 1}, {"user_id": "eve", "user_id": "ann", "action_type": "view", "timestamp": "2025-06-01"}]')
    (folder / "c.json").write_text('{"user_id": "x"}')
    (folder / "empty.json").write_text("")
    wh = Warehouse(spark, f"{scratch}/wh")
    run = lambda day: run_inbox_day(wh, str(inbox), str(day), str(archive), day, T0)
    want = {"run_date": day, "files": 4, "malformed_files": 1, "records": 6, "staged": 3, "rejected": 3, "held_back": 0, "new_users": 2, "new_actions": 2, "facts": 3}
    assert run(day) == want
    assert not list(inbox.rglob("*.json"))
    assert sorted(p.name for p in archive.rglob("*.json")) == ["a.json", "b.json", "c.json", "empty.json"]

    nothing = dict.fromkeys(want, 0)
    assert run(day) == nothing | {"run_date": day}
    assert run(date(2025, 6, 2)) == nothing | {"run_date": date(2025, 6, 2)}  # no such folder

    (folder / "a.json").write_text(json.dumps([_record("cy")]))  # an old name is a new delivery
    assert run(day) == nothing | {"run_date": day, "files": 1, "records": 1, "staged": 1, "new_users": 1, "facts": 1}
    assert sorted(p.name for p in archive.rglob("a.json*")) == ["a.json", "a.json.1"]
    assert wh.runs(RUN).count() == 4 and wh.table("fact_user_actions").count() == 4


def test_many_files_move_at_once(spark, scratch):
    names = [f"{day}/{i}.json" for day in "ab" for i in range(3)]
    for name in [f"in/{n}" for n in names] + ["out/a/0.json"]:
        (Path(scratch) / name).parent.mkdir(parents=True, exist_ok=True)
        (Path(scratch) / name).write_text(name)
    move_files(spark, [f"file:{scratch}/in/{n}" for n in [*names, "a/gone.json"]], f"{scratch}/in", f"{scratch}/out")
    assert not [p for p in (Path(scratch) / "in").rglob("*") if p.is_file() and p.name[0] != "."]
    moved = {str(p.relative_to(f"{scratch}/out")): p.read_text() for p in (Path(scratch) / "out").rglob("*.json*") if p.name[0] != "."}
    assert moved == {n: f"in/{n}" for n in names} | {"a/0.json": "out/a/0.json", "a/0.json.1": "in/a/0.json"}


def test_long_rows_are_held_back_once(spark, scratch, tables):
    wh = Warehouse(spark, f"{scratch}/wh", base_dir=tables)
    report = load_marts(wh, T0).report
    held = [r["user_id"] for r in wh.held_back().collect()]
    assert len(held) == report["held_back_rows"]
    assert load_marts(wh, T0).report["held_back_rows"] == 0


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_duplicate_users_equal_sql(spark, data_dir, part):
    folder = str(data_dir / part)
    want = duck(folder).execute(repairs.REPAIR_DUPLICATE_USERS_SQL).fetchall()
    assert_same_rows(repairs.repair_duplicate_users(spark, folder), want)


def test_merged_users_keep_one_key(spark, scratch, tables):
    names = {"dim_users": "merged_users", "fact_user_actions": "merged_facts"}
    wh = Warehouse(spark, f"{scratch}/wh", base_dir=tables, base_names=names)
    before = {r["fact_key"]: r for r in wh.table("fact_user_actions").collect()}
    kept = {r["retired_key"]: r["kept_key"] for r in repairs.merge_duplicate_users(wh).collect()}
    after = {r["fact_key"]: r for r in wh.table("fact_user_actions").collect()}
    assert after.keys() == before.keys() and kept
    for key, row in before.items():
        assert after[key].asDict() == row.asDict() | {"user_key": kept.get(row["user_key"], row["user_key"])}
    version = wh.last_version("fact_user_actions")
    assert {r["facts_moved"] for r in repairs.merge_duplicate_users(wh).collect()} == {0}
    assert wh.last_version("fact_user_actions") == version


def test_facts_are_brought_back_in_line(spark, scratch, tables):
    wh = Warehouse(spark, f"{scratch}/wh", base_dir=tables, base_marts=False)
    staged = wh.stg_logs()
    load_marts(wh, T0, batches=[r[0] for r in staged.select("batch_id").distinct().collect()], rows=staged)
    clean = wh.table("fact_user_actions")
    rows = {r["fact_key"]: r for r in clean.collect()}
    lost, twice = F.col("fact_key") % 7 == 0, clean.where("fact_key % 11 = 0")
    again = assign_dense_keys(twice.drop("fact_key"), twice.drop("fact_key").columns, "fact_key", max_key(clean, "fact_key"))
    wh.replace_table("fact_user_actions", clean.where(~lost).unionByName(again))

    changes = repairs.repair_facts(wh, staged).collect()
    repaired = {r["fact_key"]: r for r in wh.table("fact_user_actions").collect()}
    event = lambda r: tuple(r)[1:]
    assert Counter(map(event, repaired.values())) == Counter(map(event, rows.values()))
    assert all(repaired[k] == r for k, r in rows.items() if k % 7 and k in repaired)
    assert Counter(r["change"] for r in changes)["added"] >= 1 and min(r["fact_key"] for r in changes if r["change"] == "added") > max(rows)
    assert repairs.repair_facts(wh, staged).count() == 0
    # later loads go on above the repaired facts, and readers see both
    more = read_table(spark, tables, "stg_logs").where("batch_id = 1").limit(3)
    top, total = max(repaired), len(repaired)
    assert load_marts(wh, T0, batches=[1], rows=more).facts.agg(F.min("fact_key")).first()[0] > top
    assert wh.table("fact_user_actions").count() == total + 3
