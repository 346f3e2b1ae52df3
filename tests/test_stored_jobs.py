"""Jobs from stored tables, run as from the command line."""

from pyspark.sql import functions as F

from salesmart.__main__ import run
from salesmart.plans import mart_queries
from salesmart.schemas import SALE_RECORD_COLUMNS
from tests.records import sales_frame


def test_append_refreshes_marts_and_marts_can_be_rebuilt(spark, workdir):
    for number, day in enumerate(["1/5/2021", "2/5/2022"]):
        sales_frame(spark, [{"sale_date": day}]).write.parquet(f"{workdir}/in{number}/pet_sales.parquet")
    run(spark, ["load", "--input", f"{workdir}/in0", "--target", f"{workdir}/out"])
    run(spark, ["append", "--input", f"{workdir}/in1", "--target", f"{workdir}/out"])
    months = {(row.year, row.month) for row in spark.read.parquet(f"{workdir}/out/mart_date").collect()}
    assert months == {(2021, 1), (2022, 2)}
    rows = {row.mart_name: row.row_count for row in run(spark, ["marts", "--target", f"{workdir}/out"]).collect()}
    assert len(rows) == 6 and rows["mart_date"] == 2


def test_csv_folder_becomes_named_tables(spark, workdir):
    values = {"id": "1", "sale_quantity": "2", "sale_total_price": "3.50", "sale_date": "1/5/2021"}  # made up for the test
    good = ",".join(values.get(name, "") for name, _ in SALE_RECORD_COLUMNS)
    for name, text in {"a.csv": f"h\n{good}\n{good}\n", "b.csv": f"h\n{good}\nbad\n", "notes.txt": good}.items():
        with open(f"{workdir}/{name}", "w") as file:
            file.write(text)
    database = "salesmart_folder_test"
    counts = run(spark, ["load-csv-folder", "--input", workdir, "--target", f"{workdir}/out", "--database", database])
    found = {row.table_name: row.row_count for row in counts.collect()}
    assert len(found) == 16
    assert (found["raw"], found["quarantined"], found["fact_sales"], found["mart_date"]) == (3, 1, 3, 1)
    assert spark.table(f"{database}.mart_date").select(F.sum("orders_count")).first()[0] == 3


def test_monthly_mart_reads_three_columns_and_reports_read_marts(spark, sf0001):
    plan = lambda table: table._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan(mart_queries.mart_date(spark, sf0001)).split("\n") if "FileScan" in line]
    assert len(scans) == 1
    columns = scans[0].split("ReadSchema: struct<")[1].split(">")[0]
    assert sorted(part.split(":")[0] for part in columns.split(",") if ":" in part) == ["date", "price", "quantity"]
    assert "mart_date" in plan(mart_queries.revenue_period_comparison(spark, sf0001))
