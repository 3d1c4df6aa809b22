"""Batch jobs. Each reads input tables from a directory, composes operators and writes any output tables.

Jobs that read or write warehouse tables take `warehouse_dir`. If it is omitted, jobs that write do a dry run in a new
temporary warehouse, and jobs that read use the input tables directly.
"""
