"""Batch reports. Each builds a logical plan from a feed and leaves its execution to Spark."""
