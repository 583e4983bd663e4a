from __future__ import annotations

import json
from datetime import date

import numpy as np
import pytest

from panelcast.operators import skew
from panelcast.plans import serving
from panelcast.plans.features_sql import FEATURE_MATRIX_SQL
from panelcast.plans.serving_sql import (
    OBSERVATION_PREDICTIONS,
    SCORE_OBSERVATIONS_AS_OF_SQL,
    YESTERDAY_PNL_BACKFILL_SQL,
    YESTERDAY_PNL_SQL,
)
from tests.support import (
    to_sorted_pandas,
    assert_same_rows,
    list_current_files,
    last_write,
    run_sql,
    collect_sorted_tuples,
    utc,
)


def test_predictions_are_unchanged_by_sharding(
    spark, odd_dir, many_partitions, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 5)
    assert_same_rows(
        serving.score_observations_as_of(spark, odd_dir),
        run_sql(SCORE_OBSERVATIONS_AS_OF_SQL, odd_dir),
    )


def test_newly_trained_models_score_observations_with_missing_features(spark, odd_dir):
    actual = to_sorted_pandas(
        serving.train_and_score_observations(spark, odd_dir), ["observation_id"]
    )
    expected = to_sorted_pandas(
        run_sql(OBSERVATION_PREDICTIONS, odd_dir), ["observation_id"]
    )
    train_counts = (
        "model_" + to_sorted_pandas(run_sql(FEATURE_MATRIX_SQL, odd_dir)).series_ticker
    ).value_counts()
    np.testing.assert_array_equal(actual.n_train, expected.model_name.map(train_counts))
    assert list(actual.n_missing) == list(expected.n_missing)
    assert (
        list(actual.has_model)
        == list(np.isfinite(actual.prediction))
        == list(actual.n_train.notna())
    )
    # Omitted and unparseable features are treated the same, while valid features affect the prediction.
    distinct_counts = actual.groupby(
        [expected.model_name, "n_missing"]
    ).prediction.nunique()
    assert distinct_counts["model_CSV", 50] == 1 and distinct_counts["model_CSV", 0] > 1


def test_rerun_overwrites_only_its_own_sessions(spark, odd_dir, output_dir):
    earlier_df = serving.yesterday_pnl(
        spark, odd_dir, output_dir, end=utc("2026-01-10T12:00")
    )
    serving.yesterday_pnl(spark, odd_dir, output_dir)
    latest_df = serving.yesterday_pnl(spark, odd_dir, output_dir)
    assert_same_rows(
        serving.session_pnl_table(spark, output_dir).read(), earlier_df.union(latest_df)
    )


@pytest.mark.parametrize(
    ("window_days", "reason"), [(40, "no_model"), (21, "too_few_dates")]
)
def test_skipped_series_are_reported_with_reason(
    spark, odd_dir, output_dir, window_days, reason
):
    served = to_sorted_pandas(
        serving.yesterday_pnl(spark, odd_dir, output_dir, window_days=window_days)
    )
    skipped = dict(
        collect_sorted_tuples(last_write(spark, output_dir, "skipped_series"))
    )
    assert skipped[" PAD "] == reason and skipped.keys().isdisjoint(
        served.series_ticker
    )


def test_each_series_has_one_document_with_unrounded_values(
    spark, odd_dir, output_dir, many_partitions
):
    first_series = (
        serving.yesterday_pnl_documents(spark, odd_dir, output_dir)
        .first()
        .series_ticker
    )
    assert (
        serving.yesterday_pnl_documents(
            spark, odd_dir, output_dir, series=[first_series]
        ).count()
        == 1
    )
    documents = [
        json.loads(file.read_text())
        for file in list_current_files(output_dir, "session_documents", "*.json")
    ]
    expected = to_sorted_pandas(run_sql(YESTERDAY_PNL_SQL, odd_dir)).set_index("ticker")
    documents.sort(key=lambda document: min(document["prediction"]["pnl"]))
    for document, (_, positions) in zip(
        documents, expected.groupby("series_ticker"), strict=True
    ):
        fields = ("y_true", "y_hat", "signal", "pnl")
        assert document == {
            "prediction": {
                name: pytest.approx(positions[name].to_dict(), rel=1e-12)
                for name in fields
            }
        }


def test_overlapping_backfills_do_not_duplicate_run_dates(spark, odd_dir, output_dir):
    serving.yesterday_pnl_backfill(
        spark, odd_dir, output_dir, (date(2026, 2, 1), date(2026, 2, 20))
    )
    serving.yesterday_pnl_backfill(
        spark, odd_dir, output_dir, (date(2026, 2, 10), date(2026, 2, 28))
    )
    history_table = serving.session_history_table(spark, output_dir)
    assert_same_rows(history_table.read(), run_sql(YESTERDAY_PNL_BACKFILL_SQL, odd_dir))

    # Reprocessing a date with a window too short to compute any feature deletes its existing rows.
    serving.yesterday_pnl_backfill(
        spark, odd_dir, output_dir, (date(2026, 2, 2), date(2026, 2, 28)), window_days=5
    )
    assert collect_sorted_tuples(
        history_table.read().select("run_date").distinct()
    ) == [(date(2026, 2, 1),)]
