"""Readers for feed tables, log files and Kafka topics."""
