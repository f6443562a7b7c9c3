"""Spark training, persistence and scoring for the four risk models."""
