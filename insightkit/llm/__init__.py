"""Operators for preparing text corpora to train language models: filters, dedup, decontamination, mixing, scoring."""
