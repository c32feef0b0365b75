"""Readers and writers for the raw zone, stored tables and shared scratch space."""
