"""Warehouse workload and item demand forecasting on Spark."""
