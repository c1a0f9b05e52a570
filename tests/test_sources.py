"""Raw table readers: columns by name, null tokens, required columns."""

import os
import tempfile

import pytest

from orderlens.sources.tables import MissingColumnError, read_table


def test_csv_matches_columns_by_name(spark):
    folder = tempfile.mkdtemp(prefix="orderlens-csv-")
    path = os.path.join(folder, "payments.csv")
    with open(path, "w") as f:
        # made-up rows with the columns in a different order and an NA token
        f.write("payment_value,payment_type,order_id,payment_installments,payment_sequential,extra\n")
        f.write("12.50,boleto,o1,1,1,x\n")
        f.write("NA,voucher,o2,1,1,y\n")
    df = read_table(spark, path, "order_payments", fmt="csv", null_values=("", "NA"))
    rows = {r.order_id: r for r in df.collect()}
    assert float(rows["o1"].payment_value) == 12.5
    assert rows["o2"].payment_value is None
    assert df.columns[:5] == ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"]
    assert "extra" in df.columns


def test_missing_required_column_fails(spark):
    df = spark.createDataFrame([("o1",)], "order_id string")
    folder = tempfile.mkdtemp(prefix="orderlens-parquet-")
    df.write.mode("overwrite").parquet(f"{folder}/t")
    with pytest.raises(MissingColumnError):
        read_table(spark, f"{folder}/t", "order_payments")


def test_csv_tables_build_the_same_fact_table(spark, data_dir):
    """All six tables written as CSV with their columns reversed read back to the same fact table."""
    from orderlens.operators.facts import build_master
    from orderlens.sources.tables import TABLE_NAMES, read_tables

    source = f"{data_dir}/sf0.001"
    parquet = read_tables(spark, source)
    folder = tempfile.mkdtemp(prefix="orderlens-csv-tables-")
    for t in TABLE_NAMES:
        df = parquet[t]
        (
            df.select(*reversed(df.columns))
            .coalesce(1)
            .write.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            .csv(f"{folder}/{t}.csv")
        )
    csv = read_tables(spark, folder, fmt="csv")
    for t in TABLE_NAMES:
        assert csv[t].schema == parquet[t].schema
    a, b = build_master(parquet), build_master(csv)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0


def test_jobs_read_csv_and_the_latest_ingested_tables(spark, data_dir):
    """A job gives the same series from Parquet, from CSV, and from the last run that ingested the CSV to its end."""
    from orderlens.plans import ingest, series_features
    from orderlens.plans.common import INPUT_FORMAT
    from orderlens.runtime import latest_run, output_dir
    from orderlens.sources.tables import TABLE_NAMES, read_tables

    source, folder = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="orderlens-csv-jobs-")
    for t, df in read_tables(spark, source).items():
        df.write.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(f"{folder}/{t}.csv")
    expected = series_features.daily_series(spark, source).collect()
    out = f"{folder}/out"
    spark.conf.set(INPUT_FORMAT, "csv")
    try:
        assert series_features.daily_series(spark, folder).collect() == expected
        ingest.ingest_raw_tables(spark, folder, out=out)
        ingest.ingest_raw_tables(spark, folder, out=out)
    finally:
        spark.conf.unset(INPUT_FORMAT)
    finished = latest_run(spark, out)
    stopped = output_dir(spark, "ingest_raw_tables", out)  # a later run that ended after its first table
    spark.range(1).write.parquet(f"{stopped}/clean/{TABLE_NAMES[0]}.parquet")
    assert latest_run(spark, out) == finished
    assert series_features.daily_series(spark, f"{finished}/clean").orderBy("date").collect() == sorted(expected)
