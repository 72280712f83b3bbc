"""Where landed lines get lost, against independent DuckDB SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retailflow.plans.classic_sql import FEED_TO_STAR_SQL
from retailflow.plans.reconciliation import feed_to_star_reconciliation, reconcile_files
from retailflow.sources.tables import read_table

from .compare import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_landed_row_is_accounted_for(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same(feed_to_star_reconciliation(spark, data_dir), duck(data_dir), FEED_TO_STAR_SQL)


def test_file_of_which_nothing_is_left(spark, data_root):
    tables = [read_table(spark, f"{data_root}/sf0.001", t) for t in ("order_feed", "region_territories")]
    lines = tables[0].limit(5).withColumns({"order_id": F.lit(" NULL "), "source_file": F.lit("bad.csv")})
    assert [tuple(r) for r in reconcile_files(lines, tables[1]).collect()] == [("bad.csv", 5, 5, 0, 0, 0, 0, 0, 0)]
    assert reconcile_files(lines.limit(0), tables[1]).count() == 0
