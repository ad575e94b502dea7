"""Reports and read-only mart steps against their SQL statements, on the small and the odd tables."""

from pathlib import Path

import pytest

from eventmart.plans import kpis, mart_jobs, report_jobs, staging_jobs
from eventmart.plans.warehouse import Warehouse
from helpers import assert_same_rows, duck

JOBS = {
    name.lower()[: -len("_sql")]: (module, getattr(module, name))
    for module in (kpis, report_jobs, mart_jobs, staging_jobs)
    for name in dir(module)
    if name.endswith("_SQL") and not name.startswith("_")
}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, data_dir, table_set, name):
    d = str(data_dir / table_set)
    module, sql = JOBS[name]
    assert_same_rows(getattr(module, name)(spark, d), duck(d).execute(sql).fetchall())


def test_time_zone_does_not_matter(spark, data_dir):
    d = str(data_dir / "odd")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for name in ["daily_active_users", "hourly_action_counts", "sessionize_events", "weekly_retention_cohorts"]:
            assert_same_rows(getattr(report_jobs, name)(spark, d), duck(d).execute(JOBS[name][1]).fetchall())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_only_touched_dates_are_renewed(spark, scratch, tables):
    wh = Warehouse(spark, f"{scratch}/wh", base_dir=tables)
    path = f"{scratch}/kpis"
    written = lambda: {p.parent.name: p.name for p in Path(path).rglob("*.parquet")}
    old = {r["event_date"]: r for r in kpis.refresh_kpis(wh, path).collect()}
    before = written()
    facts = wh.table("fact_user_actions").where("event_timestamp is not null")
    late = facts.orderBy("event_timestamp").limit(1)
    day = late.first()["event_timestamp"].date()
    wh.replace_table("fact_user_actions", wh.table("fact_user_actions").union(late))
    new = {r["event_date"]: r for r in kpis.refresh_kpis(wh, path, late).collect()}
    touched = {d for d, r in new.items() if r["touched"]}
    assert touched == {d for d in new if 0 <= (d - day).days < 28} and new[day]["events"] == old[day]["events"] + 1
    assert {d for d, name in written().items() if before[d] != name} == {f"event_date={d}" for d in touched}
    afresh = kpis.refresh_kpis(wh, f"{scratch}/afresh").drop("touched").collect()
    assert sorted(afresh) == sorted(tuple(r)[:-1] for r in new.values())
    assert kpis.refresh_kpis(wh, path, late.where("false")).where("touched").count() == 0
