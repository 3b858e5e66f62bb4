"""Standardization of raw datasets and tracking of rejected rows."""
