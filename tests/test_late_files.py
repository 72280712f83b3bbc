"""Streams whose files arrive out of order end where one batch run over all files does."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from retailflow.operators.cdc import apply_changes
from retailflow.operators.staging import STAGING_COLUMNS, stage_sales
from retailflow.sources.classic_feed import FIELD_NAMES, load_raw
from retailflow.sources.storage import Store, scratch_root
from retailflow.sources.tables import read_table
from retailflow.streaming.classic_streams import CHANGE_SCHEMA, staging_table, start_change_stream

NOW = dt.datetime(2026, 1, 1)


def rows(table, columns):
    return Counter(tuple(r) for r in table.select(*columns).collect())


def test_an_order_keeps_its_last_change(spark, data_root):
    root = scratch_root(spark, "late-changes")
    store = Store(spark, f"{root}/tables")
    staged = stage_sales(load_raw(read_table(spark, f"{data_root}/sf0.001", "order_feed")), NOW)
    staging_table(store).write(staged, 0)
    ids = [r[0] for r in staged.select("order_id").distinct().orderBy("order_id").limit(3).collect()]

    def change(order_id, sales, seq, action="INSERT"):
        # Made-up values in the order of the feed's fields.
        fields = [order_id, "2025-01-02", "CUST-1", "Ann Lee", "Lamp", "Home", "North", sales, "1", "2.00"]
        assert len(fields) == len(FIELD_NAMES)
        return (*fields, action, False, "0", seq, NOW + dt.timedelta(seconds=seq))

    files = [[change(ids[0], "20.00", 10), change(ids[1], "1.00", 11, "DELETE")], [change(ids[0], "15.00", 5), change(ids[1], "9.00", 4)],
             [change("NEW-1", "7.00", 3), change(ids[2], "8.00", 12)], [change("NEW-1", "6.00", 2), change(ids[2], "5.00", 1, "DELETE")]]
    for file in files:
        spark.createDataFrame(file, CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        start_change_stream(spark, f"{root}/landing", store, f"{root}/checkpoint", {"availableNow": True})
    everything = spark.createDataFrame([c for file in files for c in file], CHANGE_SCHEMA)
    columns = [c for c in STAGING_COLUMNS if c != "_load_timestamp"]
    assert rows(staging_table(store).read(), columns) == rows(apply_changes(staged, everything, NOW), columns)
    assert [store.read("cdc_offset", v).first()[0] for v in store.versions("cdc_offset")] == [11, 11, 12, 12]


def test_waiting_change_files_are_merged_in_one_batch(spark):
    root = scratch_root(spark, "waiting-changes")
    store = Store(spark, f"{root}/tables")
    # Made-up values in the order of the feed's fields.
    changes = [(f"O{seq % 2}", "2025-01-02", "CUST-1", "Ann Lee", "Lamp", "Home", "North", f"{seq}.00", "1", "2.00",
                "INSERT", False, "0", seq, NOW + dt.timedelta(seconds=seq)) for seq in range(4)]
    for change in changes:
        spark.createDataFrame([change], CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
    nothing = spark.createDataFrame([], CHANGE_SCHEMA).select(*FIELD_NAMES)
    staging_table(store, 2).write(stage_sales(nothing, NOW), 0)
    start_change_stream(spark, f"{root}/landing", store, f"{root}/checkpoint", {"availableNow": True}, buckets=2)
    assert store.versions("cdc_offset") == [1]
    assert {(r["order_id"], int(r["sales"])) for r in staging_table(store, 2).read().collect()} == {("O0", 2), ("O1", 3)}
