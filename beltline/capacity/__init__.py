"""Compute capacity, demand and metric records from captured machine inventories."""
