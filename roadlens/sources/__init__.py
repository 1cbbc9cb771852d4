"""Readers and writers for telemetry, label and feature tables."""
