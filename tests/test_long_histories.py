"""Jobs over a long history or many small files send little of it to the driver."""

import glob
from tabcycle.plans.terrain import COLUMNS, collect_new_rows

TEXTS = ", ".join(f"{c} string" for c in COLUMNS)


def _raw(spark):
    return spark.createDataFrame([(1, "b", None, "raw", *["1"] * 13)], f"id long, batch_id string, created_at timestamp, processing_status string, {TEXTS}")


def test_collected_terrain_history_is_not_broadcast(spark, capsys):
    feed = spark.createDataFrame([(None, 1, [["1"] * 13, ["2"] * 13])], "served_at timestamp, batch_number int, data array<array<string>>")
    landed = collect_new_rows(feed, _raw(spark))[0]
    landed.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert [r.elevation for r in landed.collect()] == ["2"]
