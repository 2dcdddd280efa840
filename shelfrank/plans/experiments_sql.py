"""DuckDB reference query for the popularity experiment. ALS experiments are randomly initialised, so they have none."""

from shelfrank.plans.shared_sql import (
    FINAL_TRAINING_ROWS,
    MEAN_METRICS,
    as_single_run,
    popularity_lists,
    user_metrics,
)

POPULARITY_METRICS = " UNION ALL ".join(
    f"""
    SELECT '{group}' AS split, {MEAN_METRICS}
    FROM {user_metrics(as_single_run(popularity_lists(training, f"{group}_observed")), f"{group}_heldout")}
    """
    for group, training in (
        ("validation", "(FROM train UNION ALL FROM validation_observed)"),
        ("test", FINAL_TRAINING_ROWS),
    )
)
