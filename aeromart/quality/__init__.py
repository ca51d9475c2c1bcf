"""Data quality checks for rows that cleaning rules and joins silently drop or duplicate."""
