"""Audit logging: job messages, ingestion of raw console logs, and reports."""
