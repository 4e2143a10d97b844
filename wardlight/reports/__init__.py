"""Batch reports on readings, incidents, alerts, devices and movement."""
