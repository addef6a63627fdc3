"""Sessions stored as one folder per daily shard: pruning, types and equal results."""

import os

from tallyhub.plans import web
from tallyhub.sources import schemas
from tallyhub.sources.tables import Tables
from tests.compare import spark_rows
from tests.conftest import data_root


def test_shard_folders_are_pruned_and_keep_string_dates(spark, tmp_path):
    flat_root = os.path.join(data_root(), "sf0.01")
    flat = Tables(spark, flat_root)
    root = tmp_path / "tables"
    root.mkdir()
    flat.read("web_sessions").write.partitionBy("date").parquet(str(root / "web_sessions.parquet"))

    sharded = Tables(spark, str(root))
    df = sharded.web_sessions("20170101", "20170331", with_hits=False)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "20170101" in plan
    assert dict(df.dtypes)["date"] == "string"

    assert spark_rows(web.monthly_traffic(sharded.web_sessions(with_hits=False))) == \
        spark_rows(web.monthly_traffic(flat.web_sessions(with_hits=False)))
    narrow = sharded.web_sessions(schema=schemas.SESSIONS_FOR_FUNNEL)
    assert spark_rows(web.product_funnel(narrow)) == \
        spark_rows(web.product_funnel(flat.web_sessions(schema=schemas.SESSIONS_FOR_FUNNEL)))
