"""Table evolution doubling and the incremental daily-viewer result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.jobs import evolution, viewers
from quarry.jobs.viewers import DailyViewerStore
from quarry.plans import evolution as plan
from quarry.plans import viewers as vplan
from tests.conftest import data_dir


def test_three_rows_become_48(spark, scratch_dir):
    # The roster example: three students aged 21, 19 and 25.
    seed = spark.createDataFrame([("Kapil Rao", 21, "Spark"), ("Asha", 19, "SQL"), ("Ravi", 25, "ML")],
                                 "Name string, Age int, Course string")
    out = plan.evolve_table(spark, seed, f"{scratch_dir}/t", plan.ROSTER_STEPS, f"{scratch_dir}/w")
    assert out.count() == 48
    assert out.where(F.col("Category").isNotNull()).count() == 24
    assert out.where(F.col("State").isNotNull()).count() == 24
    assert out.where(F.col("Age") == 20).count() == 8
    assert out.where(F.col("Name").contains("Kajal")).count() == 8


def test_registered_evolution_jobs(spark):
    d = data_dir("odd")
    n = spark.read.parquet(f"{d}/student_roster.parquet").count()
    assert evolution.evolve_student_table(spark, d).count() == 16 * n
    app = evolution.append_with_new_column(spark, d)
    assert app.count() == 2 * n and app.where("Category = 'Student'").count() == n


def test_increment_applied_twice_changes_nothing(spark, scratch_dir):
    d = data_dir("odd")
    events = spark.read.parquet(f"{d}/viewer_events.parquet")
    store = DailyViewerStore(spark, f"{scratch_dir}/store")
    store.start(events.where(F.col("source_file").startswith("viewer_base")))
    inc = events.where(F.col("source_file").startswith("viewer_incremental"))
    once = {r.date: r.viewers for r in store.update(inc).collect()}
    twice = {r.date: r.viewers for r in store.update(inc).collect()}
    full = {r.date: r.viewers for r in vplan.daily_viewers(events).collect()}
    assert once == twice == full


def test_all_ranges_laws(spark):
    d = data_dir("odd")
    ranges = {(r.lo, r.hi): r.viewers for r in viewers.viewers_all_ranges(spark, d).collect()}
    daily = {r.date: r.viewers for r in viewers.daily_viewers(spark, d).collect()}
    n = len(daily)
    assert len(ranges) == n * (n + 1) // 2
    for day, v in daily.items():
        assert ranges[(day, day)] == v
    dates = sorted(daily)
    for i, lo in enumerate(dates):
        for a, b in zip(dates[i:], dates[i + 1:]):
            assert ranges[(lo, a)] <= ranges[(lo, b)]


def test_approximate_counts_within_three_percent(spark):
    for folder in ("sf0.01", "odd"):
        d = data_dir(folder)
        exact = {r.date: r.viewers for r in viewers.daily_viewers(spark, d).collect()}
        approx = {r.date: r.viewers for r in viewers.approx_daily_viewers(spark, d).collect()}
        assert exact.keys() == approx.keys()
        assert all(abs(approx[k] - v) <= 0.03 * v for k, v in exact.items())


def test_store_resumes_from_latest_version(spark, scratch_dir):
    d = data_dir("odd")
    events = spark.read.parquet(f"{d}/viewer_events.parquet")
    store = DailyViewerStore(spark, f"{scratch_dir}/store")
    store.start(events.where(F.col("source_file").startswith("viewer_base")))
    inc = events.where(F.col("source_file").startswith("viewer_incremental"))
    store.update(inc)
    reopened = DailyViewerStore(spark, f"{scratch_dir}/store")
    assert reopened.version == store.version == 2
    again = {r.date: r.viewers for r in reopened.update(inc).collect()}
    assert again == {r.date: r.viewers for r in vplan.daily_viewers(events).collect()}


def test_half_done_update_is_redone_exactly(spark, scratch_dir):
    d = data_dir("odd")
    events = spark.read.parquet(f"{d}/viewer_events.parquet")
    store = DailyViewerStore(spark, f"{scratch_dir}/store")
    store.start(events.where(F.col("source_file").startswith("viewer_base")))
    inc = events.where(F.col("source_file").startswith("viewer_incremental"))
    # An update that died after writing its pairs but before its daily result.
    vplan.viewer_days(inc).write.parquet(f"{scratch_dir}/store/pairs/v=2")
    reopened = DailyViewerStore(spark, f"{scratch_dir}/store")
    assert reopened.version == 1
    got = {r.date: r.viewers for r in reopened.update(inc).collect()}
    assert got == {r.date: r.viewers for r in vplan.daily_viewers(events).collect()}


def test_new_history_hides_the_old_one(spark, scratch_dir):
    # Made-up viewing events.
    def seen(*rows):
        return spark.createDataFrame([(v, "Video Watched", day) for v, day in rows], "distinct_id string, event string, date string")
    store = DailyViewerStore(spark, f"{scratch_dir}/store")
    store.start(seen(("a", "01-10-20"), ("b", "01-10-20"), ("c", "01-10-20")))
    store.update(seen(("d", "02-10-20")))
    store.start(seen(("a", "01-10-20")))
    reopened = DailyViewerStore(spark, f"{scratch_dir}/store")
    assert [tuple(r) for r in reopened.daily().collect()] == [(dt.date(2020, 10, 1), 1)]
    got = reopened.update(seen(("a", "01-10-20"), ("b", "01-10-20"), ("d", "03-10-20"))).collect()
    assert {r.date: r.viewers for r in got} == {dt.date(2020, 10, 1): 2, dt.date(2020, 10, 3): 1}


def test_daily_result_exported_as_one_headerless_csv(spark):
    import glob
    from quarry.session import job_folder
    d = data_dir("odd")
    daily = {r.date: r.viewers for r in viewers.update_daily_viewers(spark, d).collect()}
    root = job_folder(spark, "update_daily_viewers", d).replace("file:", "")
    parts = glob.glob(f"{root}/export/part-*.csv")
    assert len(parts) == 1
    with open(parts[0]) as fh:
        lines = [ln.strip().split(",") for ln in fh if ln.strip()]
    assert {(dt.date.fromisoformat(a), int(b)) for a, b in lines} == set(daily.items())
