from __future__ import annotations

from datetime import date
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from panelcast.models import predictors
from panelcast.models.predictors import RulePredictor, SparkEstimator
from panelcast.operators import skew
from panelcast.plans import backtests
from panelcast.plans.backtests_sql import BACKTEST_RESUME_SQL, REFIT_METRICS_SQL
from panelcast.plans.features_sql import FEATURE_MATRIX_SQL
from tests.support import (
    to_sorted_pandas,
    assert_same_rows,
    count_commits,
    run_sql,
    stopping_in,
)

ORDER = ["series_ticker", "bar_date", "ticker"]


@pytest.fixture(scope="module")
def matrix(small_dir) -> pd.DataFrame:
    pdf = to_sorted_pandas(run_sql(FEATURE_MATRIX_SQL, small_dir), ORDER)
    return pdf.assign(date_no=pdf.groupby("series_ticker").bar_date.rank("dense") - 1)


def test_walk_forward_accepts_pandas_udf_predictor(spark, small_dir, matrix):
    reversal_udf = F.pandas_udf(lambda last_return: -last_return, "double")
    results = to_sorted_pandas(
        backtests.walk_forward(spark, small_dir, RulePredictor(reversal_udf("ret_1"))),
        ORDER,
    )
    test_rows = matrix[matrix.date_no >= 60]
    np.testing.assert_allclose(
        results.pnl, -np.sign(test_rows.ret_1) * test_rows.target
    )


def test_pooled_forest_scores_all_test_rows_and_correlates_with_target(
    spark, medium_dir
):
    features = to_sorted_pandas(run_sql(FEATURE_MATRIX_SQL, medium_dir), ORDER)
    results = to_sorted_pandas(
        backtests.pooled_forest_backtest(spark, medium_dir), ORDER
    )
    np.testing.assert_allclose(
        results.y_true, features.target[features.bar_date.rank(method="dense") > 60]
    )
    assert results.y_hat.corr(results.y_true) > 0.1


def test_refit_metrics_aggregate_across_shards(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 20)
    assert_same_rows(
        backtests.refit_metrics(spark, odd_dir), run_sql(REFIT_METRICS_SQL, odd_dir)
    )


def test_interrupted_backtest_resumes_without_skipping_or_reprocessing_dates(
    spark, small_dir, output_dir
):
    backtests.continue_backtest(
        spark, small_dir, output_dir, stop_after=date(2025, 11, 30)
    )
    with stopping_in("resumable_results"):
        backtests.continue_backtest(spark, small_dir, output_dir)
    assert_same_rows(
        backtests.continue_backtest(spark, small_dir, output_dir),
        run_sql(BACKTEST_RESUME_SQL, small_dir),
    )

    n_commits = count_commits(output_dir, "resumable_results")
    backtests.continue_backtest(spark, small_dir, output_dir)
    assert count_commits(output_dir, "resumable_results") == n_commits


def test_refits_run_sequentially_when_too_large_to_cache_together(
    spark, small_dir, configure
):
    def run_backtest() -> tuple:
        with mock.patch.object(
            predictors, "run_together", wraps=predictors.run_together
        ) as run_together_spy:
            estimator = SparkEstimator(DecisionTreeRegressor(maxDepth=1))
            results = backtests.walk_forward(
                spark, small_dir, estimator, min_train=100, refit_freq=150
            ).toArrow()
        return results, [len(call.args) - 1 for call in run_together_spy.call_args_list]

    concurrent_results, (n_fits,) = run_backtest()
    configure({skew.TASK_LIMIT_SETTING: 100})
    sequential_results, batch_sizes = run_backtest()
    assert n_fits > 1 and batch_sizes == [1] * n_fits
    assert_same_rows(sequential_results, concurrent_results)
