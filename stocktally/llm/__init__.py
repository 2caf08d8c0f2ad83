"""Operators for preparing text corpora: filtering, deduplication, mixing and tokenising at scale."""
