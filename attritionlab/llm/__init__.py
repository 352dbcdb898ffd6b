"""Operators for preparing large text corpora: filtering, de-duplication, scanning and mixing."""
