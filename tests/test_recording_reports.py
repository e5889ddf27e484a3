"""Worked examples of leaders, episodes and audits, and the stored risk dataset.

All vehicles are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from lanewatch.operators import audit, episodes
from lanewatch.plans import frame_queries as fq
from lanewatch.plans import jobs
from lanewatch.plans.trajectory import TrajectoryPlan
from lanewatch.sources.tables import RECORDINGS_SCHEMA, TRACKS_META_SCHEMA, TRACKS_SCHEMA, TrajectoryTables


def tables(spark, tracks, meta, recordings=(1,)):
    def frame(rows, schema):
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)
    return TrajectoryTables(frame([{"recordingId": r, "frameRate": 25.0, "duration": 10.0, "locationId": 1} for r in recordings], RECORDINGS_SCHEMA),
                            frame(meta, TRACKS_META_SCHEMA), frame(tracks, TRACKS_SCHEMA))


def car(i, frame, x, v, lane=2, **more):
    return {"recordingId": 1, "id": i, "frame": frame, "x": x, "xVelocity": v, "laneId": lane, "width": 5.0, "height": 2.0,
            "precedingId": 0, "dhw": 0.0, "ttc": 0.0, **more}


@pytest.mark.parametrize("scope", ["lane", "recording"])
def test_risk_towards_leaders(spark, scope):
    # Both followers are 31.5 m behind a car that is 10 m/s slower; one of these drives in the next lane.
    tracks = [r for k in (1, 2) for r in (
        car(1, k, 30.0 * k, 30.0, precedingId=2, leftPrecedingId=3), car(2, k, 36.5 + 30.0 * k, 20.0),
        car(3, k, 36.5 + 30.0 * k, 20.0, lane=3))]
    plan = TrajectoryPlan(tables(spark, tracks, [{"recordingId": 1, "id": i, "drivingDirection": 2} for i in (1, 2, 3)]),
                          fq.DEFAULT_PARAMS.with_(leader_scope=scope))
    r = plan.frame_ssm.where("id = 1 AND frame = 1").first()
    assert r.D_net == pytest.approx(31.5) and r.TTC == pytest.approx(1.8) and r.DRAC == pytest.approx(10 / 3)
    if scope == "recording":
        assert r.TTC_L == pytest.approx(1.8) and r.DRAC_L == pytest.approx(10 / 3) and r.DRAC_L_valid_mask == 1
    else:
        assert r.TTC_L is None and r.DRAC_L is None and r.DRAC_L_valid_mask == 0


def test_episodes_end_with_the_conflict_or_the_leader(spark):
    # frame, lane, leader, TTC, DRAC
    rows = [(1, 2, 9, 4.0, None), (2, 3, 9, 3.0, 1.0), (5, 3, 9, None, 3.4),  # frames 3 and 4 are missing
            (6, 3, 8, 2.0, None), (7, 3, 8, 5.0, 1.0), (8, 3, 8, 1.0, 9.0)]
    frames = spark.createDataFrame([(1, 7, *r, 25.0) for r in rows],
                                   "recordingId long, id long, frame int, laneId int, precedingId long, TTC double, DRAC double, frameRate double")
    got = episodes.conflict_episodes(frames).orderBy("start_frame").drop("recordingId", "id")
    assert [tuple(r) for r in got.collect()] == [(1, 5, 9, 2, 3, 3 / 25, 3.0, 3.4), (6, 6, 8, 3, 1, 1 / 25, 2.0, None), (8, 8, 8, 3, 1, 1 / 25, 1.0, 9.0)]


def test_audit_counts_each_fault(spark):
    tracks = [car(1, 1, 0.0, 1.0), car(1, 1, 0.0, 1.0), car(1, 2, None, 1.0), car(1, 5, 7.0, 1.0, precedingId=2), car(1, 6, 6.0, 1.0, precedingId=4),
              car(2, 5, 9.0, 1.0), car(2, 5, 9.5, 1.0)]
    t = tables(spark, tracks, [{"recordingId": 1, "id": 1, "drivingDirection": 1}, {"recordingId": 3, "id": 1}], recordings=(1, 3))
    got = {r.recordingId: tuple(r)[1:] for r in audit.audit_recordings(t).collect()}
    assert got == {1: (True, 7, 2, 2, 1, 2, 1, 1, 7.0), 3: (False, 0, 0, 0, 0, 0, 0, 0, None)}


def test_classes_under_other_thresholds(spark):
    d = data_dir("sf0.001")
    rows = fq.threshold_sensitivity(spark, d, (0.8, 1.0, 1.2)).collect()
    assert len(rows) == 3 * 3 * 5 and all(r.n_changed == 0 for r in rows if r.factor == 1.0)
    labels = fq.risk_labels(spark, d).select("TTC_cls4", "DRAC_cls4", "PSD_cls4").collect()
    for r in rows:
        if r.factor == 1.0:
            assert r.n_windows == sum(x[f"{r.metric}_cls4"] == r.cls for x in labels)
    total = lambda m, f: sum(r.n_windows * r.cls for r in rows if (r.metric, r.factor) == (m, f))
    assert total("TTC", 0.8) <= total("TTC", 1.0) <= total("TTC", 1.2) and total("DRAC", 0.8) >= total("DRAC", 1.2)


def test_dataset_is_stored_with_its_summaries(spark, tmp_path):
    out, d = str(tmp_path / "set"), data_dir("sf0.001")
    jobs.build_risk_dataset(spark, data_dir("odd"), out)
    got = jobs.build_risk_dataset(spark, d, out)
    assert got.count() == fq.lane_ttc_risk(spark, d).count()
    stored = {t: spark.read.parquet(f"{out}/{t}") for t in ("windows", "clean", "stats", "mask_coverage", "label_counts", "skipped")}
    assert len(stored["windows"].columns) == 71 and stored["clean"].count() == got.where("is_clean").count()
    assert stored["stats"].where(F.col("name") == "PSD_time_p05").count() == 1 and stored["label_counts"].count() == 3


def test_conflicting_tracks_go_to_quarantine(spark, tmp_path):
    out, d = str(tmp_path / "tracks"), data_dir("odd")
    unique = jobs.store_unique_tracks(spark, d, out)
    assert unique.count() == unique.select("recordingId", "id", "frame").distinct().count()
    assert spark.read.parquet(f"{out}/conflicts").count() == unique.where("conflict").agg(F.sum("n_rows")).first()[0]
