"""Readers: tables, topics, line files, relational tables and generators."""
