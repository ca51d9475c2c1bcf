"""The core pipeline: clean five inputs, build the fact table, load the warehouse and report."""
