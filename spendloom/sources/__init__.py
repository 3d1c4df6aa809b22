"""Readers for the raw tables and parsers for their JSON payloads. Schemas are never inferred."""
