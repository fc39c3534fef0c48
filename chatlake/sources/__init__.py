"""Readers for dump tables, JSON dump files and published archives."""
