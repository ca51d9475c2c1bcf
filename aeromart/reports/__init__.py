"""Revenue, traffic and customer metrics for the dashboards."""
