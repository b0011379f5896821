"""Model training, persistence and scoring, with evaluation reports saved alongside each model."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.arithmetic import share
from parcelmart.functions.columns import aliased_columns
from parcelmart.operators.running import running_totals
from parcelmart.storage import files

log = logging.getLogger(__name__)

# Risk scores are sorted within bins of this width to avoid a global sort in a single task.
_RISK_BIN_WIDTH = 2**-14


@dataclass(frozen=True)
class ModelStore:
    """A directory containing one fitted `model` and its reports."""

    spark: SparkSession
    folder: str

    def train(self, stages: Sequence, train_df: DataFrame, untrained: float) -> None:
        """Fit and save a pipeline. If the training set is empty, the saved model predicts the constant `untrained`."""
        if train_df.isEmpty():
            stages = [
                SQLTransformer(
                    statement=f"SELECT *, double({untrained}) AS prediction FROM __THIS__"
                )
            ]
        Pipeline(stages=list(stages)).fit(train_df).write().overwrite().save(
            f"{self.folder}/model"
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the saved model's `prediction` column; for a classifier, this is the probability of label 1."""
        scored = PipelineModel.load(f"{self.folder}/model").transform(df)
        if "probability" in scored.columns:
            scored = scored.withColumn("prediction", vector_to_array("probability")[1])
        return scored.select(*df.columns, "prediction")

    def report(self, name: str, metrics: DataFrame) -> None:
        """Write and log a small metrics report."""
        files.overwrite(metrics, f"{self.folder}/{name}")
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s of %s: %s",
                name,
                self.folder,
                [row.asDict() for row in self.read_report(name).collect()],
            )

    def read_report(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


def evaluate_risk_scores(
    scored: DataFrame, label_col: str, score_col: str
) -> DataFrame:
    """Compute the ROC AUC, mean predicted risk and observed positive rate over the labeled rows."""
    labeled = scored.where(f"{label_col} IS NOT NULL").select(
        *aliased_columns(
            everyone="0",
            level=score_col,
            risk=score_col,
            positives=f"int({label_col})",
            negatives=f"int(NOT {label_col})",
        )
    )
    cumulative_columns = {
        "negatives_reached": "negatives",
        "positives_reached": "positives",
        "risk_reached": "risk",
    }
    cumulative_totals = running_totals(
        labeled, ["everyone"], "level", _RISK_BIN_WIDTH, cumulative_columns
    )
    # Mann-Whitney U: for each positive, count the negatives with a lower score; ties count as half.
    u_statistic = "sum(positives * (negatives_reached - negatives / 2))"
    return cumulative_totals.agg(
        *aliased_columns(
            examples="coalesce(sum(positives + negatives), 0)",
            area_under_roc=share(
                u_statistic, "double(sum(positives)) * sum(negatives)"
            ),
            mean_risk=share("sum(risk)", "sum(positives + negatives)"),
            true_share=share("sum(positives)", "sum(positives + negatives)"),
        )
    )
