"""Readers and writers for captures, reports, prediction exports, models and incremental tables."""
