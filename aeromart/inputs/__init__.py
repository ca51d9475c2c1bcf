"""Generation of a refresh's five CSV inputs from an export, stored pages and synthetic data."""
