"""Customer jobs: RFM measures, scores and segments, and monthly cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import customers
from orderlens.plans.common import master, tables, write_table
from orderlens.runtime import cut_lineage, finish_run, output_dir

# percentile_approx accuracy for the approximate scores: rank error below n / 10,000.
APPROX_ACCURACY = 10_000


def rfm_base(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.rfm_base(master(spark, source_dir))


def frequency_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.frequency_rank(customers.rfm_base(master(spark, source_dir)))


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.rfm_scores(customers.rfm_base(master(spark, source_dir)))


def rfm_segments(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Score and segment every customer and write the table."""
    path = output_dir(spark, "rfm_segments", out)
    return finish_run(write_table(customers.rfm_segments(master(spark, source_dir)), path), path)


def approx_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM segments with quartile edges from ``percentile_approx`` instead of a global sort."""
    return customers.rfm_segments(master(spark, source_dir), approx_accuracy=APPROX_ACCURACY)


def _segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return cut_lineage(customers.rfm_segments(master(spark, source_dir)))


def segment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.segment_counts(_segments(spark, source_dir))


def segment_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.segment_revenue(_segments(spark, source_dir))


def segment_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.segment_points(_segments(spark, source_dir))


def segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly movement of customers between segments, each month scored by what was known at its end."""
    return customers.segment_migration(customers.monthly_segments(master(spark, source_dir)))


def segment_outcomes(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Whether segments tell good customers from lost ones: what each bought in the 90 days after scoring."""
    path = output_dir(spark, "segment_outcomes", out)
    return finish_run(write_table(customers.segment_outcomes(master(spark, source_dir, materialise=True)), path), path)


def segments_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.segments_by_state(_segments(spark, source_dir), tables(spark, source_dir)["customers"])


def cohort_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.cohort_counts(master(spark, source_dir))


def approx_cohort_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.approx_cohort_counts(master(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Cohort sizes and retention by month offset, written as a long table."""
    path = output_dir(spark, "cohort_retention", out)
    return finish_run(write_table(customers.cohort_retention(customers.cohort_counts(master(spark, source_dir))), path), path)


def cohort_retention_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pivoted retention view: one row per cohort month, one column per observed offset."""
    return customers.retention_matrix(customers.cohort_retention(customers.cohort_counts(master(spark, source_dir))))
