"""Jobs that fit models on the training engines only and apply them to all engines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultsmith.config import STANDARD_RECIPE, Recipe
from faultsmith.functions.values import filter_complete_rows
from faultsmith.models.classifier import (
    FaultClassifier,
    confusion_matrix,
    recall_by_class,
)
from faultsmith.models.tuning import search_forest_sizes
from faultsmith.operators.labelling import is_faulty, is_healthy
from faultsmith.operators.scores import compute_pooled_auc
from faultsmith.operators.splits import TEST, TRAIN, add_split_from_lists
from faultsmith.plans.build import fit_model
from faultsmith.plans.outputs import write_reports
from faultsmith.schema import FEATURES, LABELLED_ORDER, READING_COLUMNS
from faultsmith.session import checkpoint_dataframe
from faultsmith.sources.tables import write_parquet


def _prepare_model_rows(labelled: DataFrame, engine_lists: DataFrame) -> DataFrame:
    return add_split_from_lists(
        filter_complete_rows(labelled, [*READING_COLUMNS, "fault_label"]), engine_lists
    )


def _is_healthy_train() -> Column:
    return (F.col("split") == TRAIN) & is_healthy()


def _materialise_healthy_train(rows: DataFrame) -> DataFrame:
    """Checkpoint the healthy training features, since fitting makes several passes over this small subset."""
    return checkpoint_dataframe(rows.where(_is_healthy_train()).select(*FEATURES))


def _prepare_catalog_rows(
    labelled: DataFrame, engine_lists: DataFrame, recipe: Recipe
) -> DataFrame:
    return _prepare_model_rows(
        labelled.where(
            F.col("fault_label").isin([fault.label for fault in recipe.catalog])
        ),
        engine_lists,
    )


def _filter_split(rows: DataFrame, split_name: str) -> DataFrame:
    return rows.where(F.col("split") == split_name)


def rescore_from_train(
    labelled: DataFrame,
    engine_lists: DataFrame,
    output_path: str,
    recipe: Recipe = STANDARD_RECIPE,
) -> DataFrame:
    """Score all classes with a model fitted on healthy training rows only, to avoid leakage from test engines.

    Writes the complete rows with ``new_score`` and a ``fitted`` flag to the Parquet partitions ``split=train``
    and ``split=test`` under ``output_path``, and returns the written table.
    """
    rows = _prepare_model_rows(labelled, engine_lists)
    model = fit_model(_materialise_healthy_train(rows), recipe)
    rescored = rows.withColumns(
        {"fitted": _is_healthy_train(), "new_score": model.score()}
    )
    write_parquet(rescored, output_path, partition_by="split")
    return labelled.sparkSession.read.schema(rescored.schema).parquet(output_path)


def tune_forest(
    labelled: DataFrame, engine_lists: DataFrame, recipe: Recipe = STANDARD_RECIPE
) -> DataFrame:
    """Fit forests of several sizes on healthy training rows and rank them by fault detection on the test split."""
    rows = _prepare_model_rows(labelled, engine_lists)
    return search_forest_sizes(
        _materialise_healthy_train(rows), _filter_split(rows, TEST), seed=recipe.seed
    )


def predict_faulty(
    labelled: DataFrame,
    engine_lists: DataFrame,
    work_path: str,
    recipe: Recipe = STANDARD_RECIPE,
) -> DataFrame:
    """Predict each row's ``fault_probability`` and write the test split's ROC AUC to ``work_path/test_auc``."""
    rows = _prepare_catalog_rows(labelled, engine_lists, recipe)
    model = FaultClassifier.fit(_filter_split(rows, TRAIN), is_faulty(), 2, recipe.seed)
    probability = F.col("probabilities")[1].alias("fault_probability")
    predictions = checkpoint_dataframe(
        model.transform(rows).select(
            *LABELLED_ORDER, "split", is_faulty().alias("is_faulty"), probability
        )
    )
    write_reports(
        work_path,
        test_auc=compute_pooled_auc(
            _filter_split(predictions, TEST), "fault_probability"
        ),
    )
    return predictions


def predict_fault_type(
    labelled: DataFrame,
    engine_lists: DataFrame,
    work_path: str,
    recipe: Recipe = STANDARD_RECIPE,
) -> DataFrame:
    """Predict each row's class and write the test split's ``confusion`` and ``recall`` reports to ``work_path``."""
    rows = _prepare_catalog_rows(labelled, engine_lists, recipe)
    labels = F.lit([fault.label for fault in recipe.catalog]).cast("array<long>")
    fault_types = F.lit([fault.fault_type for fault in recipe.catalog])
    target = F.array_position(labels, F.col("fault_label")) - 1
    model = FaultClassifier.fit(
        _filter_split(rows, TRAIN), target, len(recipe.catalog), recipe.seed
    )

    predicted_index = (
        F.array_position("probabilities", F.array_max("probabilities")) - 1
    )
    prediction_columns = [
        F.get(labels, predicted_index).alias("predicted_label"),
        F.get(fault_types, predicted_index).alias("predicted_type"),
    ]
    predictions = checkpoint_dataframe(
        model.transform(rows).select(*LABELLED_ORDER, "split", *prediction_columns)
    )
    confusion = confusion_matrix(_filter_split(predictions, TEST))
    write_reports(work_path, confusion=confusion, recall=recall_by_class(confusion))
    return predictions
