import random

import numpy as np
import pytest

from tallyhouse.dataset import Dataset
from tallyhouse.functions.person import WORKER, age_group
from tallyhouse.models import imputation, queries
from tallyhouse.models.additive import Effects
from tallyhouse.models.donors import find_income_donors
from tallyhouse.models.earnings import fit_earnings_regression
from tallyhouse.models.linkage import link_persons
from tallyhouse.models.worker_types import WorkerTypes, fit_worker_types
from tallyhouse.schema import ANSWERS, PERSON_SCHEMA
from tests.support import (
    to_multiset,
    run_sql_with_shared_terms,
    create_staging_df,
    create_df,
)


@pytest.fixture(params=["small_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_income_donor_is_preceding_row_with_fallback_to_following(spark):
    incomes = [None, 10.0, 0.0, None, None, 20.0, None]
    df = create_staging_df(
        spark, *({"income": x, "edu": None} for x in incomes), {"income": None}
    )
    assert set(
        to_multiset(find_income_donors(df.withColumn("age_group", age_group())))
    ) == {
        (0, 1, 10.0),
        (3, 1, 10.0),
        (4, 1, 10.0),
        (6, 5, 20.0),
        (7, None, None),
    }


def test_earnings_regression_matches_numpy(spark, odd_data):
    design_sql = """SELECT 1 AS intercept, ln(hrs_work) AS log_hours, age / 10 AS age,
        (age / 10) ** 2 AS age_squared, (gender = 'male') IS TRUE AS male,
        (edu = 'college') IS TRUE AS college, (edu = 'grad') IS TRUE AS grad, disability, ln(income)
        FROM stored_persons WHERE paid_worker AND stored_persons.age BETWEEN 16 AND 99"""
    pdf = run_sql_with_shared_terms(odd_data, design_sql).to_pandas().astype(float)
    x, y = pdf.iloc[:, :-1], pdf.iloc[:, -1]
    coefficients, (rss,), *_ = np.linalg.lstsq(x, y)
    std_errors = np.sqrt(rss / (len(x) - 8) * np.linalg.inv(x.T @ x).diagonal())
    actual = {
        row.term: row[1:]
        for row in queries.income_regression(spark, odd_data).collect()
    }
    assert actual == {
        term: pytest.approx((coefficient, std_error, len(x)), rel=1e-7)
        for term, coefficient, std_error in zip(x, coefficients, std_errors)
    }


@pytest.mark.parametrize("count", [8, 40])
def test_too_few_rows_or_collinear_terms_give_null_coefficients(spark, count):
    rng = random.Random(6)
    overrides = [
        {
            "income": rng.uniform(1, 9),
            "hrs_work": rng.uniform(1, 9),
            "age": rng.randint(20, 60),
            "gender": rng.choice(["male", None]),
            "edu": rng.choice(["college", "grad"]),
            "disability": rng.random() < 0.5,
        }
        for _ in range(count)
    ]
    coefficients_df = fit_earnings_regression(create_staging_df(spark, *overrides))
    assert to_multiset(coefficients_df.drop("term")) == {(None, None, count): 8}


def test_income_model_beats_education_baseline_on_test_set(spark, data, tmp_path):
    workers_df = Dataset(spark, data).staged_employed(WORKER)
    result = imputation.train_income_model(workers_df, str(tmp_path))
    predicate = "employment = 'employed' AND hrs_work > 0 AND coalesce(income, 1) > 0"
    pdf = run_sql_with_shared_terms(
        data, f"SELECT row_id, edu, hrs_work FROM persons WHERE {predicate}"
    ).to_pandas()
    pdf = pdf.merge(result.scored.toPandas(), "outer", validate="1:1").fillna(
        {"edu": ""}
    )
    assert (pdf.predicted_income > 0).all() and pdf.hrs_work.notna().all()

    pdf["pay"] = np.log(pdf.income / pdf.hrs_work)
    train, test = (pdf[pdf.subset == name] for name in ("train", "test"))
    assert (test.row_id % 5 == 0).all() and (train.row_id % 5 != 0).all()
    baseline = test.edu.map(train.groupby("edu").pay.mean()).fillna(train.pay.mean())
    rmse = np.sqrt((np.log(test.predicted_income / test.income) ** 2).mean())
    assert result.test_error == pytest.approx(rmse)
    assert rmse < np.sqrt(((test.pay - baseline) ** 2).mean())
    assert Effects.load(spark, str(tmp_path)) == result.model


def test_employment_model_beats_age_and_disability_baseline_on_test_set(spark, data):
    adults_sql = "SELECT row_id, (disability, age // 10)::TEXT AS cell FROM persons WHERE age >= 16"
    scored_pdf = queries.employment_classifier(spark, data).toPandas()
    pdf = (
        run_sql_with_shared_terms(data, adults_sql)
        .to_pandas()
        .merge(scored_pdf, "outer", validate="1:1")
    )
    assert pdf.probability.between(0, 1, "neither").all() and pdf.cell.notna().all()
    assert (pdf.employed.isna() == (pdf.subset == "impute")).all()

    labeled_pdf = pdf.dropna().astype({"employed": bool})
    train, test = (
        labeled_pdf[labeled_pdf.subset == name] for name in ("train", "test")
    )
    employed_by_cell = train.groupby("cell").employed
    baseline = test.cell.map(
        (employed_by_cell.sum() + 1) / (employed_by_cell.size() + 2)
    ).fillna(0.5)

    def log_loss(probability):
        return -np.log(np.where(test.employed, probability, 1 - probability)).mean()

    assert log_loss(test.probability) < log_loss(baseline)


def test_models_handle_constant_training_data_and_unseen_categories(spark, tmp_path):
    outlier = {
        "employment": None,
        "income": None,
        "edu": "unseen",
        "race": None,
        "age": 2**40,
    }
    df = create_staging_df(spark, *[{}] * 30, outlier)
    income_rows = imputation.train_income_model(
        df, str(tmp_path / "income")
    ).scored.collect()
    assert [row.predicted_income for row in income_rows] == pytest.approx(
        [60000] * 31, rel=1e-5
    )
    employment_df = imputation.train_employment_model(
        df, str(tmp_path / "employment")
    ).scored
    assert all(0.5 < row.probability < 1 for row in employment_df.collect())


def test_worker_clusters_converge_and_beat_fixed_segments(spark, data):
    features = """
        SELECT id, age, ln(income) AS pay, ln(hrs_work), ln(time_to_work) FROM stored_persons
        WHERE paid_worker AND time_to_work > 0 AND age BETWEEN 16 AND 99"""
    raw = (
        run_sql_with_shared_terms(data, features)
        .to_pandas()
        .set_index("id")
        .sort_index()
    )
    features = (raw - raw.mean()) / raw.std(ddof=0)
    actual = (
        queries.worker_clusters(spark, data).toPandas().set_index("id").sort_index()
    )
    centroids = features.groupby(actual.cluster_id).mean()
    assert list(centroids.index) == list(range(6))
    distances = np.linalg.norm(features.values[:, None] - centroids.values, axis=2)
    np.testing.assert_allclose(
        actual.distance, distances[range(len(raw)), actual.cluster_id], 1e-9
    )
    assert (distances.argmin(axis=1) == actual.cluster_id).mean() >= 0.99
    baseline = features.groupby(
        [raw.age >= 35, raw.age >= 50, features.pay > 0]
    ).transform("mean")
    assert (actual.distance**2).mean() < ((features - baseline) ** 2).sum(axis=1).mean()


@pytest.mark.parametrize("distinct", [2, 6])
def test_few_distinct_workers_are_assigned_separate_clusters(spark, tmp_path, distinct):
    incomes = [1.0, 1e6, 1.001e6, 1.002e6, 1.003e6, 1.004e6][:distinct] * 3
    df = create_staging_df(
        spark, *({"income": income} for income in incomes)
    ).repartition(7)
    fit_worker_types(df).save(spark, str(tmp_path))
    assigned_df = WorkerTypes.load(spark, str(tmp_path)).assign(df)
    assert list(to_multiset(assigned_df, "cluster_id").values()) == [3] * distinct
    assert all(row.distance < 1e-9 for row in assigned_df.collect())


def test_linkage_matches_resent_records_and_estimates_edit_rates(spark, odd_data):
    persons = run_sql_with_shared_terms(
        odd_data, "FROM persons WHERE paid_worker ORDER BY row_id"
    ).to_pylist()
    rng = random.Random(7)
    # Shuffle some columns across rows so near-duplicates in the sample no longer match.
    for column in ("age", "time_to_work", "birth_qrtr"):
        values = rng.sample([person[column] for person in persons], len(persons))
        persons = [person | {column: value} for person, value in zip(persons, values)]
    stored, new_persons = persons[::2], persons[1::2]
    resent = stored[:400] + [
        person | {"age": person["age"] + 1} for person in stored[400:700]
    ]

    schema = {"row_id": "bigint"} | PERSON_SCHEMA
    linkage = link_persons(
        create_df(spark, new_persons + resent, schema),
        create_df(spark, stored, schema).toDF("id", *ANSWERS),
    )
    links = linkage.links.collect()
    true_positives = [link for link in links if link.row_id == link.fact_id]
    assert len(true_positives) >= 0.95 * len(resent)
    assert len(true_positives) >= 0.97 * len(links)
    assert {link.edited_answer for link in true_positives} == {None, "age"}
    shares = dict(linkage.model.select("answer", "resent_share").collect())
    staged_count = len(new_persons + resent)
    assert shares.pop(None) == pytest.approx(400 / staged_count, rel=0.1)
    assert shares.pop("age") == pytest.approx(300 / staged_count, rel=0.1)
    assert max(shares.values()) < 0.003


def test_self_linkage_matches_every_unique_record_to_itself(spark, odd_data):
    stored_df = Dataset(spark, odd_data).prior_persons()
    links_df = link_persons(
        stored_df.withColumnRenamed("id", "row_id"), stored_df
    ).links
    unique_ids_sql = f"SELECT min(id) FROM stored_answers GROUP BY {', '.join(ANSWERS)} HAVING count(*) = 1"
    unique_ids = run_sql_with_shared_terms(odd_data, unique_ids_sql)[0].to_pylist()
    assert to_multiset(links_df, "row_id", "fact_id") == {
        (key, key): 1 for key in unique_ids
    }
