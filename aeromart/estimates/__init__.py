"""Sketches and sampling for dashboards that trade exactness for speed."""
