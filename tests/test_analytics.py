from collections import Counter
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyhouse.analytics import disclosure, incomes, queries, sketches, weights
from tallyhouse.analytics.correlations import compute_correlations
from tallyhouse.dataset import Dataset
from tallyhouse.functions.person import age_group
from tallyhouse.schema import CONTROL_TOTALS_SCHEMA, SEGMENT_COLUMNS
from tallyhouse.sources.workspace import create_local_table
from tests.support import (
    assert_same_rows,
    to_multiset,
    run_sql,
    run_sql_with_shared_terms,
    create_staging_df,
)


def compute_reference_huber(values):
    median = np.median(values)
    scale = 1.4826 * np.median(abs(values - median))
    location = median
    for _ in range(500):
        location = values.clip(
            location - 1.345 * scale, location + 1.345 * scale
        ).mean()
    return len(values), median, scale, location


def test_huber_location_matches_reference_on_edge_cases(spark):
    groups = {
        "alone": [5.0],
        "two": [1.0, 3.0],
        "heaped": [7.0, 7.0, 7.0, 1.0, 9999999.0],
        None: [1.0, 2.0, 2.0, 50.0, 51.0, 1e15],
        "gap": [1.0, 1.0, 100.0, 100.0],
    }
    staging_df = create_staging_df(
        spark, *({"edu": k, "income": x} for k, xs in groups.items() for x in xs)
    )
    actual = {
        row[0]: row[1:]
        for row in incomes.compute_robust_means(staging_df, ["edu"]).collect()
    }
    assert actual == {
        k: pytest.approx(compute_reference_huber(np.array(x)))
        for k, x in groups.items()
    }


def test_huber_location_matches_reference_on_sample_data(spark, odd_data):
    incomes_sql = "SELECT edu, age_group, list(income) FROM stored_persons WHERE paid_worker GROUP BY ALL"
    expected = {
        (edu, group): pytest.approx(
            compute_reference_huber(np.array(values)), rel=1e-10
        )
        for edu, group, values in zip(
            *run_sql_with_shared_terms(odd_data, incomes_sql).to_pydict().values()
        )
    }
    actual = queries.robust_income_mean(spark, odd_data).collect()
    assert {row[:2]: row[2:] for row in actual} == expected


def test_income_inequality_matches_definition(spark):
    values = np.array([1.0] * 8 + [5.0] + [9.0] * 3)
    equal_income_rows = [{"source_id": 2, "income": 0.1}] * 3
    staging_df = create_staging_df(
        spark, *({"income": x} for x in values), *equal_income_rows
    )
    actual = {
        row[0]: row[1:]
        for row in incomes.compute_income_inequality(staging_df).collect()
    }
    gini = abs(values[:, None] - values).sum() / (2 * 12 * values.sum())
    assert actual[1] == pytest.approx((12, gini, 18 / values.sum()))
    assert actual[2] == (3, 0.0, pytest.approx(1 / 3))
    assert actual[None][0] == 15


def test_correlations_are_null_for_constant_or_all_null_columns(spark):
    constants = {"hrs_work": 0.1, "time_to_work": None}
    overrides = [{"age": n, "income": 2.0**n, **constants} for n in range(7)]
    correlations_df = compute_correlations(
        create_staging_df(spark, *overrides), ["age", "income", *constants]
    )
    actual = {row[:2]: row[2:] for row in correlations_df.collect()}
    pearson = np.corrcoef(range(7), 2.0 ** np.arange(7))[0, 1]
    assert actual["age", "income"] == pytest.approx((7, pearson, 1.0))
    assert actual["age", "hrs_work"] == (7, None, None)
    assert actual["age", "time_to_work"] == (0, None, None)


def compute_reference_raking_weights(data_dir):
    persons_pdf = (
        run_sql_with_shared_terms(data_dir, "FROM persons")
        .to_pandas()
        .set_index("row_id")
    )
    totals_pdf = (
        run_sql(data_dir, "FROM control_totals")
        .to_pandas()
        .set_index(["margin", "category"])
    )
    margin_targets = {
        margin: persons_pdf[margin].map(totals_pdf.population[margin])
        for margin in weights.MARGINS
    }
    targets_pdf = pd.DataFrame(margin_targets).dropna()
    weight = pd.Series(1.0, targets_pdf.index)

    def compute_ratio(margin):
        return (
            weight.groupby(persons_pdf[margin]).transform("sum") / targets_pdf[margin]
        )

    for _ in range(100):
        for margin in targets_pdf:
            weight /= compute_ratio(margin)
        if all(
            (abs(compute_ratio(margin) - 1) <= 1e-9).all() for margin in targets_pdf
        ):
            break
    return pa.table(
        {"row_id": persons_pdf.index, "weight": weight.reindex(persons_pdf.index)}
    )


def test_weights_and_estimates_match_row_level_raking(spark, odd_data):
    expected = compute_reference_raking_weights(odd_data)
    assert_same_rows(queries.raking_weights(spark, odd_data), expected)
    estimates_sql = """
        SELECT edu, disability, count(*) AS persons, sum(weight) AS population,
            sum(weight * paid_worker::INT) / sum(weight) AS paid_worker_share,
            sum(weight * income) FILTER (paid_worker) / sum(weight) FILTER (paid_worker)
                AS average_income
        FROM persons JOIN raked USING (row_id) WHERE weight IS NOT NULL GROUP BY ALL"""
    actual_df = queries.weighted_population_estimates(spark, odd_data)
    assert_same_rows(
        actual_df, run_sql_with_shared_terms(odd_data, estimates_sql, raked=expected)
    )


def test_raking_reports_non_convergence_for_infeasible_margins(spark):
    totals = [("gender", "female", 10), ("gender", "male", 0), ("race", "white", 20)]
    totals = create_local_table(
        spark, [*totals, ("age_group", "adult", 30)], CONTROL_TOTALS_SCHEMA
    )
    persons_df = create_staging_df(spark, {}, {}, {"gender": "male"}).withColumn(
        "age_group", age_group()
    )
    raking = weights.fit_raking_weights(persons_df, totals)
    assert (raking.sweeps, raking.converged) == (100, False)
    assert [row.weight for row in raking.apply(persons_df).collect()] == [15, 15, None]


def test_stratified_sample_represents_every_segment(spark, odd_data):
    persons = {
        row["row_id"]: row
        for row in run_sql_with_shared_terms(odd_data, "FROM persons").to_pylist()
    }
    segment_by_id = {
        key: tuple(row[name] for name in SEGMENT_COLUMNS)
        for key, row in persons.items()
    }
    segment_sizes = Counter(segment_by_id.values())
    sample = queries.stratified_person_sample(spark, odd_data).collect()
    sample_sizes = Counter(segment_by_id[key] for key in {row.row_id for row in sample})
    assert sample_sizes == {
        segment: ceil(size / 20) for segment, size in segment_sizes.items()
    }
    for row in sample:
        segment = segment_by_id[row.row_id]
        assert row[1:] == (
            *segment,
            segment_sizes[segment],
            segment_sizes[segment] / sample_sizes[segment],
        )
    estimated_married = sum(
        row.weight * persons[row.row_id]["married"] for row in sample
    )
    exact_married = sum(row["married"] for row in persons.values())
    assert (
        abs(estimated_married - exact_married) / len(persons) <= 3 / len(sample) ** 0.5
    )


def test_approximate_quantiles_are_within_rank_error_bound(spark, odd_data):
    incomes_sql = "SELECT source_id, list(income) FROM staged_rows WHERE income > 0 GROUP BY ROLLUP (1)"
    groups = dict(
        zip(*run_sql_with_shared_terms(odd_data, incomes_sql).to_pydict().values())
    )
    rows = queries.approx_income_quantiles(spark, odd_data).collect()
    assert {row[:2] for row in rows} == {
        (key, p) for key in groups for p in (10, 50, 90, 99)
    }
    for row in rows:
        values = np.array(groups[row.source_id])
        quantile = row.percentile / 100
        assert row.row_count == len(values) and row.income in values
        assert (values <= row.income).mean() >= quantile - 0.001
        assert (values < row.income).mean() <= quantile + 0.001


def test_approximate_percentiles_handle_tied_incomes(spark, odd_data):
    result = queries.approx_income_percentile(spark, odd_data).toArrow()
    assert result["income"].is_null().equals(result["income_percentile"].is_null())
    non_null_pdf = result.to_pandas().dropna().sort_values("income")
    expected = non_null_pdf.income.searchsorted(non_null_pdf.income) / len(non_null_pdf)
    assert abs(non_null_pdf.income_percentile - expected).max() <= 0.003
    assert non_null_pdf.income_percentile.is_monotonic_increasing
    assert non_null_pdf.groupby("income").income_percentile.nunique().max() == 1


def test_sketches_estimate_distinct_workers_for_any_source_subset(spark, odd_data):
    exact_counts_sql = """SELECT source_id, count(*), count(DISTINCT original) FROM staged_copies
        WHERE employment = 'employed' AND {} GROUP BY ROLLUP (1)"""

    def get_expected_counts(condition):
        columns = (
            run_sql_with_shared_terms(odd_data, exact_counts_sql.format(condition))
            .to_pydict()
            .values()
        )
        return {
            key: (row_count, pytest.approx(n, rel=0.03, abs=2))
            for key, row_count, n in zip(*columns)
        }

    actual = {
        row[0]: row[1:]
        for row in queries.approx_distinct_workers(spark, odd_data).collect()
    }
    assert actual == get_expected_counts("true")
    source_ids = sorted(filter(None, actual))[:5]
    sketches_df = sketches.build_worker_sketches(Dataset(spark, odd_data).staged())
    merged_estimate = sketches.estimate_workers_across_senders(
        sketches_df, source_ids
    ).first()
    assert (
        tuple(merged_estimate)
        == get_expected_counts(f"source_id IN {source_ids}")[None]
    )


def test_bootstrap_stress_intervals_match_normal_approximation(spark, odd_data):
    scores_sql = """SELECT gender, edu, list(25 * least(time_to_work / 60, 1) ** 2
        * least(hrs_work / 60, 1) * if(age >= 65, 1.5, 1))
        FROM stored_persons WHERE paid_worker AND time_to_work > 0 GROUP BY ALL"""
    columns = run_sql_with_shared_terms(odd_data, scores_sql).to_pydict().values()
    groups = {(gender, edu): np.array(values) for gender, edu, values in zip(*columns)}
    for row in queries.bootstrap_stress_interval(spark, odd_data).collect():
        values = groups.pop(row[:2])
        assert (row.commuters, row.mean_stress) == (
            len(values),
            pytest.approx(values.mean()),
        )
        if len(values) >= 100:
            std_error = values.std(ddof=1) / len(values) ** 0.5
            bounds = values.mean() + np.array([-1.645, 1.645]) * std_error
            assert [row.lower_90, row.upper_90] == pytest.approx(
                bounds, abs=0.4 * std_error
            )
    assert not groups


def test_null_quasi_identifier_forms_separate_equivalence_class(spark):
    staging_df = create_staging_df(
        spark, {}, {}, {}, {"race": None}, {"race": None}, {"age": 99}
    )
    assert to_multiset(disclosure.compute_reidentification_risk(staging_df, k=3)) == {
        (1, 6, 3, 1, 3, 3): 1
    }
