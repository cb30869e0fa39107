from cardwatch.operators import staging


def test_lines_are_not_moved_to_find_their_file(spark):
    """Else one task would sort all lines of a file."""
    lines = spark.createDataFrame([("1", "a.txt"), ("2", "b.txt"), ("3", "a.txt")], "transaction_id string, source_file string")
    files = spark.createDataFrame([("a.txt", "transactions", True, 1)], "path string, feed string, chosen boolean, batch_order int").selectExpr("*", "date'2026-03-05' as batch_date")
    tagged = staging.tag_lines(lines, files, "transactions")
    assert sorted(r.transaction_id for r in tagged.collect()) == ["1", "3"]
    plan = tagged._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_lines_are_parsed_once(spark):
    """A filter on the parsed values must not parse them again below the join."""
    columns = "transaction_id string, transaction_date string, amount string, card_num string, oper_type string, oper_result string, terminal string, source_file string"
    lines = [("1", "2026-03-05 10:00:00", "1 000,50", "c", "PAYMENT", "SUCCESS", "T1", "a.txt"), ("2", "2026-03-05 10:00:00", "1,2,3", "c", "PAYMENT", "SUCCESS", "T1", "a.txt"),
             ("3", "2026-02-30 10:00:00", "5", "c", "PAYMENT", "SUCCESS", "T1", "a.txt"), ("4", None, None, None, None, None, None, "a.txt")]
    files = spark.createDataFrame([("a.txt", "transactions", True, 1)], "path string, feed string, chosen boolean, batch_order int").selectExpr("*", "date'2026-03-05' as batch_date")
    staged = staging.staged_transactions(spark.createDataFrame(lines, columns), files)
    assert {r.transaction_id: str(r.amount) for r in staged.collect()} == {"1": "1000.50", "4": "None"}
    filters = [line for line in staged._jdf.queryExecution().executedPlan().toString().splitlines() if "Filter" in line]
    assert filters and not any("regexp_replace" in line or "try_cast" in line for line in filters)
