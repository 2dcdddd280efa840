"""Offline experiments: evaluation cohorts, hyperparameter searches and model comparisons."""
