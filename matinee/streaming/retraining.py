"""Retraining of the live model on streamed ratings, run alongside the serving job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matinee import schemas
from matinee.operators.evaluation import compare_models
from matinee.operators.quality import STAR_SCALE
from matinee.operators.requests import decode_messages, extract_ratings
from matinee.operators.time_split import RATING_COLUMNS, TimeSplit
from matinee.plans.training import refit_and_save
from matinee.sources.models import ModelRegistry, SavedModel
from matinee.sources.topics import Topic
from matinee.streaming.consumer import Consumer, StreamJob
from matinee.streaming.feedback import REPORTED_RATINGS_SCHEMA
from matinee.support.frames import cached, create_local_df, union_all

DECISIONS_SCHEMA = (
    "refit_no BIGINT, live_model STRING, candidate_model STRING, n_train BIGINT, n_holdout BIGINT, n_unused BIGINT, "
    "n_quarantined BIGINT, n_common BIGINT, live_rmse DOUBLE, candidate_rmse DOUBLE, promoted BOOLEAN"
)
MIN_COMMON_ROWS = 100


def retrain(
    topic: Topic,
    ratings: DataFrame,
    registry: ModelRegistry,
    consumer: Consumer,
    train_fraction: float = 0.8,
    min_common: int = MIN_COMMON_ROWS,
    on_refit: Callable[[], None] = lambda: None,
) -> StreamJob:
    """Train a candidate per batch and promote it if it outperforms the live model. The result is the decision log.

    This runs as a separate query, intended for a long trigger ``interval`` such as several hours. It shares only
    the registry with the serving job, so training never blocks requests. ``on_refit`` is called when training starts.

    The most recent ratings in the batch form the holdout set. Neither model has seen them, and they are added to the
    next refit's training set. Promotion requires at least ``min_common`` holdout rows scored by both models. The
    candidate retains the live model's factors for users with no training ratings, so nobody loses recommendations.

    A single extreme outlier would corrupt every later candidate, so ratings outside the star scale are quarantined:
    warehouse rows in ``warehouse_quarantine``, and streamed rows in ``quarantine`` along with invalid messages. Each
    decision accounts for all rows so far as training, holdout, unused (in neither side of the split) or quarantined.
    """
    spark = consumer.spark
    is_in_range = col("rating").between(min(STAR_SCALE), max(STAR_SCALE))
    streamed_ratings = consumer.table("streamed_ratings", REPORTED_RATINGS_SCHEMA)
    quarantine = consumer.table("quarantine", schemas.MESSAGES)
    warehouse_quarantine = consumer.table("warehouse_quarantine", schemas.RATINGS)
    decisions = consumer.table("decisions", DECISIONS_SCHEMA)

    def train_and_evaluate(
        batch_id: int, candidate_name: str, split: TimeSplit, n_batch_ratings: int
    ) -> dict:
        live_name, saved_model = registry.live()
        live_model = saved_model.load(spark)
        train_dfs = (
            ratings.filter(is_in_range),
            streamed_ratings.read(before=batch_id),
            split.train,
        )
        train = union_all(df.select(*RATING_COLUMNS) for df in train_dfs)
        on_refit()
        candidate = refit_and_save(
            train,
            live_model,
            SavedModel(consumer.path(candidate_name)),
            keep_users=True,
        )
        live_metrics, candidate_metrics = compare_models(
            {"live": live_model, "candidate": candidate}, split.test
        )
        return {
            "refit_no": batch_id + 1,
            "live_model": live_name,
            "candidate_model": candidate_name,
            "n_train": train.count(),
            "n_holdout": split.n_test,
            "n_unused": n_batch_ratings - split.n_train - split.n_test,
            "n_quarantined": quarantine.read().count()
            + warehouse_quarantine.read().count(),
            "n_common": candidate_metrics.n_common,
            "live_rmse": live_metrics.rmse,
            "candidate_rmse": candidate_metrics.rmse,
            "promoted": candidate_metrics.is_best
            and candidate_metrics.n_common >= min_common,
        }

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        candidate_name = f"{consumer.name}-{batch_id + 1}"
        # Persist the decision before promoting, so a replayed batch never retrains a model that is already live.
        if decisions.next_version() <= batch_id:
            rejected = decode_messages(messages).filter(
                ~(col("is_valid") & is_in_range)
            )
            quarantine.add(rejected.select(*messages.columns), batch_id)
            warehouse_quarantine.replace(ratings.filter(~is_in_range), batch_id)
            with cached(extract_ratings(messages).filter(is_in_range)) as batch_ratings:
                streamed_ratings.add(batch_ratings, batch_id)
                decision = train_and_evaluate(
                    batch_id,
                    candidate_name,
                    TimeSplit(batch_ratings, train_fraction),
                    batch_ratings.count(),
                )
            decisions.add(
                create_local_df(spark, [decision], DECISIONS_SCHEMA), batch_id
            )
        if (
            not decisions.read()
            .filter(f"refit_no = {batch_id + 1} AND promoted")
            .isEmpty()
        ):
            registry.promote(candidate_name, SavedModel(consumer.path(candidate_name)))

    return StreamJob(
        consumer.for_each_batch(
            topic.stream(), process_batch, [streamed_ratings, quarantine, decisions]
        ),
        decisions.read,
    )
