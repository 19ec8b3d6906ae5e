"""Prepare text corpora for language model training: filter, deduplicate, redact, tokenise and pack.

This package is independent of the trip detector. It reuses a few shared helpers, and nothing
else in the library imports it. See ``README.md`` in this directory for the operators.
"""
