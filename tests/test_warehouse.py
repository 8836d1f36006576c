from tributary.plans import warehouse as wh


def test_reject_reason_takes_first_column(spark):
    spec = wh.SSB_SUPPLIER
    rows = [(1, None, "x" * 30, "c", "n", "r", "p"), (2, "n", "a", "c" * 11, "n", "r", "p"), (3, "n", "a", "c", "n", "r", "p")]
    raw = spark.createDataFrame(rows, "s_suppkey long, s_name string, s_address string, s_city string, s_nation string, s_region string, s_phone string")
    out = {r.row_key: r.reason for r in wh.rejected_rows(wh.conform(raw, spec), spec).collect()}
    assert out == {1: "null:s_name", 2: "too_long:s_city"}
    assert wh.loaded_rows(wh.conform(raw, spec)).count() == 1


def test_quarantine_keeps_whole_rejected_rows(spark, sf):
    out = wh.work_dir(spark, "quarantine-test")
    conformed = wh.conform(spark.read.parquet(f"{sf}/lineorder.parquet"), wh.LINEORDER)
    wh.quarantine_raw(conformed, wh.LINEORDER, out)
    q = spark.read.parquet(f"{out}/quarantine/lineorder")
    assert q.columns == wh.LINEORDER.column_names + ["reason"]
    assert q.count() == wh.rejected_rows(conformed, wh.LINEORDER).count() > 0
