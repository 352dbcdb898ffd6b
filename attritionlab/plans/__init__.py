"""Composed jobs: each reads a folder of tables and answers one question."""
