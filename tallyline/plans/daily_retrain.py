"""Daily champion/challenger retraining of the click-through rate model.

After each day, a challenger is trained on all data to date. It and the champion are evaluated on the next
day's unseen rows, and the model with the lower RMSE is served. Each example is one ad on one day.

Tables under the work folder, each partitioned by ``date``::

    ad_days/   per-ad totals, re-read only when that day or an earlier one is restated
    new_ads/   ads first seen on that day, used to compute ad age
    days/      the moments of the day's examples, its evaluation, and the resulting champion's weights
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyline.ml import ctr
from tallyline.ml.linear import LinearFit, fit_elastic_nets
from tallyline.ml.models import save_model
from tallyline.ml.moments import Moments, compute_moments_by_group
from tallyline.operators.ad_features import (
    AD_KEY,
    FEATURES,
    LABEL,
    aggregate_ad_totals,
    build_daily_features,
)
from tallyline.session import in_parallel, persisted, create_summary_df
from tallyline.sources import files
from tallyline.sources.parquet import (
    truncate_partitions,
    read_or_empty,
    overwrite_partitions,
    store,
)

logger = logging.getLogger(__name__)

_EVALUATION_SCHEMA = (
    "trained_through date, train_rows bigint, test_rows bigint, challenger_rmse double, "
    "champion_rmse double, baseline_rmse double, promoted boolean, champion_trained_through date"
)
_DAILY_STATE_SCHEMA = f"date date, mean array<double>, covariance array<double>, champion_terms array<double>, {_EVALUATION_SCHEMA}"


def retrain_daily(events: DataFrame, work_folder: str) -> DataFrame:
    """Ingest complete days of the log, save the champion to ``model``, and return the evaluation ``history``.

    A new day requires one fit and reads no earlier totals. Reprocessing a day overwrites it and replays the
    evaluations from that date. The result does not depend on how days are batched across calls, and an
    interrupted call is recovered by retrying it. RMSE is measured in clicks per 100 views.
    """
    spark = events.sparkSession
    totals = aggregate_ad_totals(events, "date")
    written_dates = overwrite_partitions(
        totals, files.join(work_folder, "ad_days"), "date"
    )
    if written_dates:
        _replay_from(spark, min(written_dates), totals.schema, work_folder)
    evaluations = _read_daily_state(spark, work_folder).filter(
        col("trained_through").isNotNull()
    )
    history = evaluations.select(
        col("date").alias("test_date"), *StructType.fromDDL(_EVALUATION_SCHEMA).names
    )
    return store(history.coalesce(1), files.join(work_folder, "history"))


def _replay_from(
    spark: SparkSession, start_date: date, totals_schema: StructType, work_folder: str
) -> None:
    stored_states = _read_daily_state(spark, work_folder).collect()
    prior_states = sorted(
        (state for state in stored_states if state.date < start_date),
        key=lambda state: state.date,
    )
    moments = {
        state.date: _deserialize_moments(state) for state in prior_states
    } | _compute_daily_moments(spark, start_date, totals_schema, work_folder)
    dates = sorted(moments)
    cumulative_moments = dict(zip(dates, accumulate(moments[day] for day in dates)))

    def fit_through(end_date: date) -> LinearFit:
        return fit_elastic_nets(
            spark, cumulative_moments[end_date], [ctr.RECOMMENDED_PARAMS]
        )[0]

    cutoff_dates = dates[max(len(prior_states) - 1, 0) : -1]
    challengers = dict(zip(cutoff_dates, in_parallel(spark, fit_through, cutoff_dates)))
    states = [state.asDict() for state in prior_states]
    for day in dates[len(prior_states) :]:
        evaluation = (
            _evaluate_challenger(
                states[-1], challengers[states[-1]["date"]], moments[day]
            )
            if states
            else {}
        )
        states.append({"date": day, **_serialize_moments(moments[day]), **evaluation})

    champion_date = states[-1].get("champion_trained_through") if states else None
    if champion_date is None:
        logger.info(
            "No model yet: one day is needed to learn from, and a later one to test on"
        )
    elif champion_date in challengers or len(stored_states) > len(prior_states):
        save_model(
            (challengers.get(champion_date) or fit_through(champion_date)).model,
            files.join(work_folder, "model"),
        )
    _write_daily_state(spark, states[len(prior_states) :], start_date, work_folder)


def _compute_daily_moments(
    spark: SparkSession, start_date: date, totals_schema: StructType, work_folder: str
) -> dict[date, Moments]:
    """Compute the moments of each day's examples from ``start_date`` onward, and record each day's new ads."""
    totals = read_or_empty(
        spark, files.join(work_folder, "ad_days"), totals_schema
    ).filter(col("date") >= start_date)
    new_ads_folder = files.join(work_folder, "new_ads")
    known_ads = read_or_empty(
        spark, new_ads_folder, totals.select(*AD_KEY, "date").schema
    ).filter(col("date") < start_date)
    with persisted(build_daily_features(totals, known_ads)) as features:
        moments = compute_moments_by_group(
            ctr.build_training_examples(features), FEATURES, LABEL, col("date")
        )
        _overwrite_partitions_from(
            start_date,
            features.filter(col("day_count") == 0).select(*AD_KEY, "date"),
            new_ads_folder,
        )
    return moments


def _evaluate_challenger(
    prev_state: Mapping[str, object], challenger: LinearFit, test_moments: Moments
) -> dict[str, object]:
    """Evaluate the previous day's challenger and champion on the current day's rows and decide on promotion."""
    champion_terms = prev_state.get("champion_terms")
    challenger_rmse = challenger.rmse(test_moments)
    champion_rmse = (
        test_moments.rmse(np.array(champion_terms[:-1]), champion_terms[-1])
        if champion_terms
        else None
    )
    promoted = not champion_terms or challenger_rmse < champion_rmse
    return {
        "trained_through": prev_state["date"],
        "train_rows": challenger.training.count,
        "challenger_rmse": challenger_rmse,
        "champion_rmse": champion_rmse,
        "baseline_rmse": test_moments.rmse(
            np.zeros(len(FEATURES)), challenger.training.label_mean
        ),
        "promoted": promoted,
        "champion_trained_through": (
            prev_state["date"] if promoted else prev_state["champion_trained_through"]
        ),
        "champion_terms": (
            [*challenger.coefficients.tolist(), challenger.intercept]
            if promoted
            else champion_terms
        ),
    }


def _serialize_moments(moments: Moments) -> dict[str, object]:
    return {
        "test_rows": moments.count,
        "mean": moments.mean.tolist(),
        "covariance": moments.covariance.ravel().tolist(),
    }


def _deserialize_moments(state: Row) -> Moments:
    return Moments(
        FEATURES,
        LABEL,
        state.test_rows,
        np.array(state.mean),
        np.reshape(state.covariance, (len(state.mean), -1)),
    )


def _read_daily_state(spark: SparkSession, work_folder: str) -> DataFrame:
    return read_or_empty(
        spark, files.join(work_folder, "days"), StructType.fromDDL(_DAILY_STATE_SCHEMA)
    )


def _write_daily_state(
    spark: SparkSession,
    states: Sequence[Mapping[str, object]],
    start_date: date,
    work_folder: str,
) -> None:
    columns = StructType.fromDDL(_DAILY_STATE_SCHEMA).names
    state_df = create_summary_df(
        spark,
        [[state.get(name) for name in columns] for state in states],
        _DAILY_STATE_SCHEMA,
    )
    _overwrite_partitions_from(start_date, state_df, files.join(work_folder, "days"))


def _overwrite_partitions_from(start_date: date, df: DataFrame, folder: str) -> None:
    """Overwrite all date partitions from ``start_date`` onward, truncating those with no rows in ``df``."""
    existing_dates = {
        name.removeprefix("date=")
        for name in files.list_names(df.sparkSession, folder)
        if "=" in name
    }
    written_dates = set(map(str, overwrite_partitions(df, folder, "date")))
    truncate_partitions(
        df,
        folder,
        "date",
        {day for day in existing_dates - written_dates if day >= str(start_date)},
    )
