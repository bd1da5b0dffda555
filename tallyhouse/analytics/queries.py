"""Named queries that compute population statistics from a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    commuters,
    disclosure,
    incomes,
    segments,
    sketches,
    weights,
)
from tallyhouse.analytics.correlations import compute_correlations
from tallyhouse.analytics.suppression import build_suppressed_cube
from tallyhouse.dataset import Dataset
from tallyhouse.functions.person import COMMUTER, PAID_WORKER
from tallyhouse.operators.bags import union_all
from tallyhouse.operators.columns import nan_to_null
from tallyhouse.operators.sampling import stratified_sample
from tallyhouse.schema import ANSWERS, MEASURES, SEGMENT_COLUMNS
from tallyhouse.sources.tables import write_parquet
from tallyhouse.sources.workspace import materialize, new_workspace_path

SEGMENT_LABELS = ("gender", "edu", "race")
SAMPLE_ONE_IN = 20


def star_segment_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mart metrics from the stored star schema, with one ranked row per segment."""
    return segments.build_segment_scorecard(
        Dataset(spark, sf_dir).prior_persons("employment", *SEGMENT_LABELS)
    )


def income_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate paid workers' income and hours over every grouping set of the segment columns."""
    workers = _read_stored_workers(spark, sf_dir, *SEGMENT_LABELS)
    return segments.build_income_cube(workers)


def income_category_crosstab(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-tabulate stored persons by home language and citizenship against income band."""
    return segments.count_by_income_band(Dataset(spark, sf_dir).prior_persons("lang"))


def labor_force_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute participation and unemployment rates by gender, education and disability."""
    return segments.compute_labor_force_rates(
        Dataset(spark, sf_dir).prior_persons("employment", "gender", "edu")
    )


def age_pyramid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the age distribution by gender for each race, with cumulative shares."""
    return segments.count_by_age_band(
        Dataset(spark, sf_dir).prior_persons("race", "gender")
    )


def income_mart_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how the income mart would change if the staged persons replaced the stored ones."""
    staged_workers = Dataset(spark, sf_dir).staged_employed(PAID_WORKER)
    return segments.compare_segment_incomes(
        _read_stored_workers(spark, sf_dir, *SEGMENT_LABELS), staged_workers
    )


def income_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact income quantiles of paid workers per segment."""
    return incomes.compute_income_quantiles(
        _read_stored_workers(spark, sf_dir, *SEGMENT_LABELS), SEGMENT_COLUMNS
    )


def gender_pay_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare median hourly pay of female and male paid workers by education and age group."""
    return incomes.compute_pay_gap(
        _read_stored_workers(spark, sf_dir, "gender", "edu"), ["edu", "age_group"]
    )


def income_inequality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute paid workers' Gini index and top-decile income share, per sender and overall."""
    return incomes.compute_income_inequality(
        Dataset(spark, sf_dir).staged_employed(PAID_WORKER)
    )


def robust_income_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a mean income that is robust to sentinel values, by education and age group."""
    return incomes.compute_robust_means(
        _read_stored_workers(spark, sf_dir, "edu"), ["edu", "age_group"]
    )


def measure_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations of paid workers' age, hours, income and commute."""
    correlations = compute_correlations(
        _read_stored_workers(spark, sf_dir), ["age", *MEASURES]
    )
    return correlations.withColumnRenamed("count", "workers")


def most_stressed_commuters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten commuters by commute stress for each sender."""
    return commuters.get_most_stressed_commuters(
        Dataset(spark, sf_dir).staged_employed(COMMUTER)
    )


def bootstrap_stress_interval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean commute stress by gender and education, with a 90% bootstrap interval."""
    stored_commuters = Dataset(spark, sf_dir).prior_employed(COMMUTER, "gender", "edu")
    return commuters.bootstrap_stress_intervals(stored_commuters, ["gender", "edu"])


def reidentification_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count persons per sender who could be re-identified from their demographic attributes."""
    return disclosure.compute_reidentification_risk(
        Dataset(spark, sf_dir).staged_persons()
    )


def stratified_person_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a deterministic, weighted 5% stratified sample of persons that covers every segment."""
    persons = (
        Dataset(spark, sf_dir).staged_persons().select("row_id", *ANSWERS, "age_group")
    )
    sample = stratified_sample(persons, SEGMENT_COLUMNS, "row_id", SAMPLE_ONE_IN)
    stored_sample = write_parquet(sample, new_workspace_path(spark, "sample"))
    return stored_sample.selectExpr(
        "row_id", *SEGMENT_COLUMNS, "stratum_rows AS stratum_persons", "weight"
    )


def raking_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a raking weight for each person, calibrated to the population control totals."""
    dataset = Dataset(spark, sf_dir)
    persons = materialize(dataset.staged_persons().select("row_id", *weights.MARGINS))
    weighted = weights.fit_raking_weights(persons, dataset.control_totals()).apply(
        persons
    )
    return write_parquet(
        weighted.select("row_id", "weight"), new_workspace_path(spark, "weights")
    )


def weighted_population_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate population size, paid worker share and mean income by education and disability."""
    dataset = Dataset(spark, sf_dir)
    keys = ["edu", "disability"]
    return weights.estimate_population(
        dataset.staged_persons(), dataset.control_totals(), keys
    )


def approx_income_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles of the staged incomes, per sender and overall."""
    return sketches.approx_quantiles_by_sender(Dataset(spark, sf_dir).staged())


def approx_income_percentile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each stored person's percentile rank in the overall income distribution."""
    facts = nan_to_null(
        Dataset(spark, sf_dir).prior_facts().select("id", "income"), ["income"]
    )
    return sketches.with_approx_percentile(facts, "income", "income_percentile")


def approx_distinct_workers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a sketch per sender and estimate the number of employed persons after deduplication."""
    worker_sketches = sketches.build_worker_sketches(Dataset(spark, sf_dir).staged())
    stored_sketches = write_parquet(
        worker_sketches, new_workspace_path(spark, "worker-sketches")
    )
    return union_all(
        [
            sketches.estimate_workers_per_sender(stored_sketches),
            sketches.estimate_workers_across_senders(stored_sketches),
        ]
    )


def _read_stored_workers(spark: SparkSession, sf_dir: str, *labels: str) -> DataFrame:
    return Dataset(spark, sf_dir).prior_employed(PAID_WORKER, *labels)
