"""The physical plans the jobs are meant to have."""

from kestrel.plans import adclicks, catalog


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_parses_in_jvm(spark, sf):
    plan = _plan(adclicks.daily_counts(adclicks.load_clicks(spark, sf)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<topic:string,kafka_partition:int,kafka_offset:bigint,value:string>" in plan


def test_partition_join_prunes_nations(spark, sf):
    df = catalog.pruned_partition_join(spark, sf)
    plan = df._jdf.queryExecution().optimizedPlan().toString() + _plan(df)
    assert "dynamicpruning" in plan.lower()


def test_hot_user_join_is_split_by_adaptive_execution(spark):
    """One user holds a third of the clicks; the enrichment join must split that partition."""
    from pyspark.sql import functions as F

    clicks = spark.range(30_000).select(
        F.col("id").cast("int").alias("kafka_partition"), F.col("id").alias("kafka_offset"),
        F.lit(None).cast("date").alias("day"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 5000 + 100).cast("bigint").alias("user_id"),
        (F.col("id") % 50).alias("ad_id"))
    users = spark.range(6000).select(F.col("id").alias("id"), F.lit("F").alias("gender"), F.lit("1").alias("user_level"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        out = adclicks.enrich_with_users(clicks, users)
        got = out.collect()
        assert len(got) == 30_000
        assert sum(1 for r in got if r["user_id"] == 7 and r["gender"] == "F") == 10_000
        assert "skew=true" in _plan(out)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
