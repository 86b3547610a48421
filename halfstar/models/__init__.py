"""Rating models: fitting, tuning, validating, storing and scoring."""
