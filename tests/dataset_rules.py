"""Invariants for any labelled dataset built with the standard recipe."""

import numpy as np
import pandas as pd

from faultsmith.schema import FEATURES, READING_COLUMNS

CLASSES = {
    0: ("healthy", "none"),
    1: ("gradual_drift", "sensor_2|sensor_7"),
    2: ("bias_shift", "sensor_4|sensor_8"),
    3: ("noise_increase", "sensor_3"),
    4: ("spike", "sensor_9"),
    5: ("coupled_fault", "sensor_11|sensor_12"),
}


def _select_and_sort(pdf: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    return pdf[columns].sort_values(columns, ignore_index=True)


def assert_valid_labelled_dataset(
    labelled_pdf: pd.DataFrame, accepted_pdf: pd.DataFrame
) -> None:
    """Assert that each class matches the input except in its target columns, and scores depend only on features."""
    assert (
        set(labelled_pdf.fault_label) == set(CLASSES)
        and not labelled_pdf.isna().any().any()
    )
    for label, class_pdf in labelled_pdf.groupby("fault_label"):
        assert set(zip(class_pdf.fault_type, class_pdf.fault_target)) == {
            CLASSES[label]
        }
        target_columns = [
            name for name in READING_COLUMNS if name in CLASSES[label][1].split("|")
        ]
        other_columns = [name for name in READING_COLUMNS if name not in target_columns]
        assert _select_and_sort(class_pdf, other_columns).equals(
            _select_and_sort(accepted_pdf, other_columns)
        )
        assert not any(
            np.array_equal(np.sort(class_pdf[name]), np.sort(accepted_pdf[name]))
            for name in target_columns
        )
    assert labelled_pdf.anomaly_score.between(-0.5, 0.5, inclusive="right").all()
    assert labelled_pdf.groupby(list(FEATURES)).anomaly_score.nunique().max() == 1
