"""Joins, running aggregates and ID assignment that stay parallel under heavy key skew."""
