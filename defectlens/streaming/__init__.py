"""Structured Streaming jobs that keep the unique raw tables and the risk table
current while landings keep arriving."""
