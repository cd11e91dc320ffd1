"""Star schema models: a sales fact table and four dimensions, all derived from raw tables."""
