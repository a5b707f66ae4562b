"""Operators for preparing text corpora: extraction, filtering, de-duplication, scoring and mixing."""
