"""Predictive models trained on the star schema, using Spark ML or closed-form estimators."""
