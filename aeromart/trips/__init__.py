"""Temporal analyses of flights and bookings: round trips, overlaps, connections and peaks."""
