"""Stages run from the command-line entry point."""

from candlekit import cli, schemas
from candlekit.sources.tables import append_partitioned, read_path, read_table


def test_metrics_and_report_stages(spark, data_root, workdir):
    tables = f"{data_root}/sf0.001"
    append_partitioned(read_table(spark, tables, "bronze_candles"), f"{workdir}/landing")
    cli.main(["metrics", "--landing", f"{workdir}/landing", "--metrics", f"{workdir}/metrics"])
    assert read_path(spark, f"{workdir}/metrics", schemas.METRICS).count() > 0
    cli.main(["report", "--metrics", f"{workdir}/metrics", "--reports",
              f"{workdir}/reports", "--markdown", f"{workdir}/markdown", "--work", f"{workdir}/work",
              "--as-of", "2025-03-10T00:00:00Z"])
    assert [r["date"] for r in read_path(spark, f"{workdir}/reports", schemas.REPORTS).collect()] == ["2025-03-10"]


def test_sliced_metrics_stage_writes_the_same_table(spark, data_root, workdir):
    tables = f"{data_root}/sf0.001"
    append_partitioned(read_table(spark, tables, "bronze_candles"), f"{workdir}/landing")
    cli.main(["metrics", "--landing", f"{workdir}/landing", "--metrics", f"{workdir}/whole"])
    cli.main(["metrics", "--landing", f"{workdir}/landing", "--metrics", f"{workdir}/sliced", "--slice-buckets", "50"])
    whole = read_path(spark, f"{workdir}/whole", schemas.METRICS)
    sliced = read_path(spark, f"{workdir}/sliced", schemas.METRICS)
    assert whole.count() == sliced.count()
    assert whole.exceptAll(sliced).count() == 0
