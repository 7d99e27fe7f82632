"""Readers and writers for input tables, landed JSON, backup stores and job-managed tables."""
