"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can
state, keyed by job name.  The SQL reads the input tables as views named
after them; tests compare each job with its SQL."""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))

# job name -> SQL file, relative to this package
_SQL_FILES = {
    "curve_clean": "sources/clean_samples.sql",
    "curve_quarantine": "sources/quarantined_samples.sql",
    # merging a later batch into an earlier clean table, or keeping the table
    # from a stream, ends in the same table as cleaning every delivery at once
    "curve_merge": "sources/clean_samples.sql",
    "train_test_split": "plans/seeded_split.sql",
    "image_quarantine": "sources/rejected_images.sql",
    "series_profile": "sources/series_catalogue.sql",
    "kfold_assign": "plans/fold_assignment.sql",
    "add_noise": "plans/noisy_targets.sql",
    "class_counts": "plans/class_tally.sql",
    "argmax_class": "plans/largest_score_class.sql",
    "epoch_batches": "plans/epoch_batch_plan.sql",
    "scaler_fit": "plans/training_scaler.sql",
    "poly_features": "plans/power_features.sql",
    "activation_functions": "plans/elementwise_activations.sql",
    "softmax_rows": "plans/class_probabilities.sql",
    "one_hot": "plans/label_indicators.sql",
    "image_ingest": "plans/image_features.sql",
    "first_per_class": "plans/first_training_image.sql",
    "confusion_matrix": "plans/image_confusion.sql",
    "binary_losses": "plans/binary_network_losses.sql",
    "multiclass_losses": "plans/multiclass_network_losses.sql",
}


def reference_sql() -> dict[str, str]:
    out = {}
    for name, rel in _SQL_FILES.items():
        with open(os.path.join(_HERE, rel)) as f:
            out[name] = f.read()
    return out
