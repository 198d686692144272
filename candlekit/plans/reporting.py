"""Report jobs: the dated market report, its storage and Markdown export, and the chain
that refreshes everything from landed feed responses."""

from pyspark.sql import DataFrame, functions as F

from candlekit import schemas
from candlekit.functions import report_text
from candlekit.functions.timefmt import instant_literal, utc_day_text
from candlekit.operators import snapshot as snap
from candlekit.operators.report import narrate, report_figures, with_prompt
from candlekit.plans.ingest import ingest_candles
from candlekit.plans.load import process_candles
from candlekit.plans.metrics_jobs import compute_metrics
from candlekit.sources.tables import read_merged, read_path, replace_partitions

REPORT_COLUMNS = ["date", "report", "total_stocks", "avg_volatility"]


def _as_of(snapshot, as_of):
    # the newest time with metrics is that of a symbol's latest row, so the snapshot has it
    return instant_literal(as_of) if as_of is not None else snapshot.agg(F.max("timestamp")).scalar()


def report_row(metrics: DataFrame, as_of=None, generator=None, k: int = 5) -> DataFrame:
    """One report row (plus the summary counts) from a metrics table."""
    snapshot = snap.latest_snapshot(metrics)
    narrated = narrate(with_prompt(report_figures(snapshot, k)), generator)
    dated = narrated.withColumn("date", utc_day_text(_as_of(snapshot, as_of)))
    return dated.select(
        "date",
        report_text.markdown_report(F.col("date"), F.col("narrative"), F.col("statistics")).alias("report"),
        "total_stocks", "avg_volatility", "bullish_count", "bearish_count", "statistics")


def store_report(row: DataFrame, reports_path: str, markdown_path: str) -> None:
    """Replace the report of the row's date: one row per date in the reports table and one
    Markdown file per date in the export folder."""
    replace_partitions(row.select(*REPORT_COLUMNS), reports_path, partition_cols=("date",))
    (row.select("report", "date").repartition("date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("date").text(markdown_path))


def build_and_store_report(spark, metrics_path, reports_path, markdown_path, run_dir, as_of=None,
                           generator=None, k: int = 5) -> DataFrame:
    """Build the report row for ``as_of``'s UTC day from each symbol's latest stored metrics
    (read with columns added to later partitions), store and export it. Returns the stored row
    with the summary counts and the statistics block. The metrics table is only read.

    The row is written to the run folder first, so the narrative is generated exactly once.
    ``as_of`` only labels the report and defaults to the newest time with metrics.
    """
    metrics = read_merged(spark, metrics_path, schemas.METRICS)
    row = report_row(metrics, as_of, generator, k)
    staged = f"{run_dir}/report"
    row.write.mode("errorifexists").parquet(staged)
    kept = spark.read.parquet(staged)
    store_report(kept, reports_path, markdown_path)
    return kept


def generate_report(spark, metrics_path, reports_path, markdown_path, run_dir, as_of=None,
                    generator=None, k: int = 5) -> DataFrame:
    """The stored report row for ``as_of``: date, Markdown text, symbols and mean volatility."""
    return build_and_store_report(spark, metrics_path, reports_path, markdown_path, run_dir,
                                  as_of, generator, k).select(*REPORT_COLUMNS)


def report_store(spark, metrics_path, reports_path, markdown_path, run_dir, as_of=None,
                 generator=None) -> DataFrame:
    """Upsert the report for ``as_of`` and return the whole reports table afterwards."""
    generate_report(spark, metrics_path, reports_path, markdown_path, run_dir, as_of, generator)
    return read_path(spark, reports_path, schemas.REPORTS).select(*REPORT_COLUMNS)


def hourly_refresh(spark, paths: dict, run_dir: str, as_of=None, generator=None) -> DataFrame:
    """The scheduled chain. Each stage starts only after the previous one succeeded (an
    exception stops the chain): ingest landed responses into the store, load new candles into
    the landing table and commit offsets, recompute metrics, store the report.

    ``paths`` names: feed, store, offsets, landing, metrics, reports, markdown, quarantine,
    ingest_counts. Returns the report's figures for the date.
    """
    ingest_candles(spark, paths["feed"], paths["store"], f"{run_dir}/ingest", paths["quarantine"],
                   paths["ingest_counts"])
    process_candles(spark, paths["store"], paths["offsets"], paths["landing"], f"{run_dir}/load")
    compute_metrics(spark, paths["landing"], paths["metrics"])
    figures = build_and_store_report(spark, paths["metrics"], paths["reports"], paths["markdown"],
                                     f"{run_dir}/report", as_of, generator)
    return figures.select("date", "total_stocks", "avg_volatility", "bullish_count", "bearish_count")
