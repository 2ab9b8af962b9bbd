"""Physical plans: pruned scans, no Python in batch summaries, bounded exchanges."""

from tillstream.plans import outputs, summaries


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_brand_summary_plan(spark, sf001):
    plan = plan_text(summaries.brand_summary(spark, sf001))
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint,timestamp:timestamp>" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # The de-duplication and the window sum each need one exchange at most;
    # a narrow scan adds one hash spread that the de-duplication then reuses.
    assert plan.count("Exchange hashpartitioning") <= 3
    assert "partial_try_sum" in plan


def test_backfill_decodes_the_topic_once(spark, sf001):
    # The three tables roll up one fine-grain aggregate; adaptive execution
    # reuses its exchange, so the final plan shows the other two as reused.
    df = summaries.backfill_summaries(spark, sf001)
    df.collect()
    assert plan_text(df).count("ReusedExchange") >= 2


def test_output_check_decodes_the_topic_once(spark, sf001):
    # The sums of all outputs are read from one table that is made beforehand.
    report = outputs.validate_outputs(spark, sf001)
    assert "from_json" not in plan_text(report)
