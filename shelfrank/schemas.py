"""The names and declared schemas of the input tables."""

SPLITS = (
    "train",
    "validation_observed",
    "validation_heldout",
    "test_observed",
    "test_heldout",
)

# Interaction columns and their types, in CSV export order.
INTERACTION_TYPES = {
    "user_id": "bigint",
    "book_id": "bigint",
    "is_read": "int",
    "rating": "double",
    "is_reviewed": "int",
}
_INTERACTION_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in INTERACTION_TYPES.items()
)

NESTED_LISTS_SCHEMA = (
    "user_id bigint, recommendations array<struct<book_id: bigint, rating: float>>"
)

SCHEMAS = {
    "interactions": _INTERACTION_SCHEMA,
    **dict.fromkeys(SPLITS, _INTERACTION_SCHEMA),
    "interaction_lines": "line_id bigint, file_name string, line string",
    "interaction_events": f"event_id bigint, {_INTERACTION_SCHEMA}, event_time timestamp, arrived_at timestamp",
    "user_factors": "user_id bigint, features array<float>",
    "book_factors": "book_id bigint, features array<float>",
    "candidate_lists": NESTED_LISTS_SCHEMA,
    "run_lists": "run_id bigint, user_id bigint, book_id bigint, predicted_rating float, rank_order int",
}
