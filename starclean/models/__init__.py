"""Models for imputing missing values, trained with aggregations and applied with joins."""
