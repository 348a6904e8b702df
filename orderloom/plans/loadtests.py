"""Load test analysis."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.model import Thresholds
from orderloom.operators import loadtests, polls
from orderloom.sources.tables import read_table


def load_test_report(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Report each run's latency and failure rate, and whether it met the thresholds.

    Only deduplicated order requests are counted. A request fails if its status is outside 200 to
    399. Percentiles are exact. The CLI exit code indicates whether every run passed.
    """
    return loadtests.build_run_report(
        read_table(spark, data_dir, "http_samples"), thresholds
    )


def load_test_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean, sustained and peak throughput in accepted orders per second.

    An order is accepted if the response status is 201. Sustained throughput is the highest rate
    over any 60-second window.
    """
    return loadtests.compute_throughput(read_table(spark, data_dir, "http_samples"))


def load_test_poll_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the consumer lag and confirmed revenue polled from the views during each run.

    A poll's lag is the sum of its product counts minus its payment outcome counts. Invalid
    responses, such as error pages, are ignored.
    """
    return polls.summarize_poll_trends(read_table(spark, data_dir, "http_samples"))


def check_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each run's responses passed the status and order ID checks.

    The two checks are independent: status 201, and a JSON object with an `orderId` field.
    """
    return loadtests.summarize_response_checks(
        read_table(spark, data_dir, "http_samples")
    )


def latency_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize latency and failures by load level to show where the system saturates.

    Levels are bands of 50 concurrent users. `p95_growth` compares a band with the run's lowest.
    """
    return loadtests.summarize_load_bands(read_table(spark, data_dir, "http_samples"))


def slo_breach_episodes(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Find the intervals in each run during which an SLO threshold was breached.

    A run can pass overall and still contain breaches. Thresholds are evaluated per 10-second
    window, and consecutive breaches are merged into one episode.
    """
    return loadtests.find_breach_episodes(
        read_table(spark, data_dir, "http_samples"), thresholds
    )


def load_test_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's latency distribution with the previous run's.

    `p95_ratio` compares tail latency. `max_cdf_gap`, the Kolmogorov-Smirnov distance, detects a
    change anywhere in the distribution.
    """
    return loadtests.compare_consecutive_runs(
        read_table(spark, data_dir, "http_samples")
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles for each endpoint, per run and across all runs.

    Intended for tests too large to sort. The p50, p90, p95 and p99 estimates each have a rank error
    of about 0.05%. Rows aggregated across all runs have a null `run_id`.
    """
    return loadtests.estimate_percentiles(read_table(spark, data_dir, "http_samples"))
