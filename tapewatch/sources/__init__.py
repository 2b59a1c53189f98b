"""Readers and writers for tables, log folders, JSON records and historical replays."""
