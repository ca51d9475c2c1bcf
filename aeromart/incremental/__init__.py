"""Incremental maintenance of stored tables without full reloads. All jobs are idempotent."""
