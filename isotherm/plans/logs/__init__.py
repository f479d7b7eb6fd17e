"""Storage, search and metrics for JSON service logs.

Every query accepts either raw log lines or rows from the log store.
"""
