"""Warehouse plans: dimensions, fact, the daily load, KPIs, reports and checks."""
