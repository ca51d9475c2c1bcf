"""Identity resolution for customer accounts."""
