"""Named queries that run the models on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.dataset import Dataset
from tallyhouse.functions.person import COMMUTER, PAID_WORKER, WORKER
from tallyhouse.models.donors import find_income_donors
from tallyhouse.models.earnings import WORKING_AGE_RANGE, fit_earnings_regression
from tallyhouse.models.imputation import train_employment_model, train_income_model
from tallyhouse.models.linkage import link_persons
from tallyhouse.models.worker_types import fit_worker_types
from tallyhouse.schema import MEASURES
from tallyhouse.sources.tables import write_parquet
from tallyhouse.sources.workspace import materialize, new_workspace_path


def income_donor_imputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute each worker's missing income from a neighbouring record in the same segment."""
    return find_income_donors(Dataset(spark, sf_dir).staged_employed(WORKER))


def income_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the earnings regression on stored paid workers and return one row per term."""
    return fit_earnings_regression(
        Dataset(spark, sf_dir).prior_employed(PAID_WORKER, "gender", "edu")
    )


def income_model_imputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save an income model, then return each worker's predicted income."""
    workers = Dataset(spark, sf_dir).staged_employed(WORKER)
    return train_income_model(workers, new_workspace_path(spark, "income-model")).scored


def employment_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save an employment model, then return probabilities for persons aged 16 and up."""
    persons = Dataset(spark, sf_dir).staged_persons()
    return train_employment_model(
        persons, new_workspace_path(spark, "employment-model")
    ).scored


def worker_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save six commuter clusters, then return each stored commuter's cluster."""
    stored = Dataset(spark, sf_dir).prior_employed(COMMUTER)
    working_age_df = stored.filter(F.col("age").between(*WORKING_AGE_RANGE))
    commuters = materialize(working_age_df.select("id", "age", *MEASURES))
    model = fit_worker_types(commuters)
    model.save(spark, new_workspace_path(spark, "worker-types"))
    return model.assign(commuters).select("id", "cluster_id", "distance")


def probabilistic_person_linkage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link staged persons to stored fact ids where the match probability exceeds 0.5."""
    dataset = Dataset(spark, sf_dir)
    linkage = link_persons(dataset.staged_persons(), dataset.prior_persons())
    write_parquet(linkage.model.coalesce(1), new_workspace_path(spark, "linkage-model"))
    return linkage.links
