"""Physical plan checks: one decode per record, pruned scans, broadcast zone matching."""

import os

from kerbside.operators import frames
from kerbside.plans import reports, runs
from kerbside.streaming import sinks

FULL_DECODE = "from_json(StructField(value,StructType(StructField(version,StringType,true),StructField(time,StringType,true)," \
              "StructField(device_data,ArrayType(StructType"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_observations_decode_each_record_once(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for name in ("observations", "traffic_volume", "queue_length", "export_csv", "valid_frames", "device_snapshots"):
        plan = _plan(getattr(runs, name)(spark, d))
        assert plan.count(FULL_DECODE) == 1, name


def test_frame_scan_reads_only_needed_columns(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = _plan(runs.observations(spark, d))
    assert "ReadSchema: struct<record_id:bigint,value:string>" in plan


def test_zone_matching_broadcasts_the_cell_table(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = _plan(runs.tag_zones(spark, d))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    lanes = _plan(runs.assign_lanes(spark, d))
    assert "BroadcastHashJoin" in lanes and "SortMergeJoin" not in lanes


def test_window_metrics_read_the_cells_twice_at_most(spark):
    cells = spark.createDataFrame([], "zone_id string, kind string, road_id long, window_start timestamp, window_end timestamp, "
                                      "vehicle_id string, bin int, n long, t_first long, t_last long")
    cells = spark.createDataFrame(cells.rdd, cells.schema)
    report = reports.report_from_cells(cells, reports.ALL_KINDS, reports.DETAIL_KINDS)
    assert report._jdf.queryExecution().analyzed().toString().count("LogicalRDD") <= 2


def test_both_topics_come_from_one_pass(spark):
    obs = frames.observation_rows(spark.createDataFrame([(1, None)], "record_id long, value string"))
    assert "Union" not in sinks.topic_messages(obs)._jdf.queryExecution().analyzed().toString()
    assert sinks.topic_messages(obs).columns == ["topic", "value"]
