import pytest

from kerbside.session import fresh_folder
from kerbside.streaming import sinks


def rows(spark, *values):
    return spark.createDataFrame(list(values), "k string, v int")


def volume(spark, batch, hour=7):
    row = [("volume", "z", f"2026-05-11 {hour:02d}:{batch % 60:02d}:00", "2026-05-11 09:00:00", batch, 1)]
    report = spark.createDataFrame(row, "metric string, zone_id string, startTime string, endTime string, carCount int, roadId long")
    return sinks.report_row(report.drop("metric"), "volume")


def test_a_range_is_replaced_within_its_hours_only(spark):
    root = fresh_folder(spark, "metrics")
    for batch, hour in enumerate((6, 7, 8)):
        sinks.write_metric_batch(volume(spark, batch, hour), root, "live", batch)
    before = set(sinks.read_metric_table(spark, root, "volume").inputFiles())
    seven = 1_778_482_800_000  # 2026-05-11 07:00 UTC
    sinks.replace_metric_range(volume(spark, 50), root, seven, seven + 3_599_000)
    stored = sinks.read_metric_table(spark, root, "volume")
    assert sorted(r.carCount for r in stored.collect()) == [0, 2, 50]
    assert len(before & set(stored.inputFiles())) == 2
