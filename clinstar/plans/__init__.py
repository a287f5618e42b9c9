"""Whole jobs: warehouse builds, publication, incremental loads and storage layouts."""
