"""Catalog table writes and the event outbox."""
