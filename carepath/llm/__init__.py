"""Preparing text corpora for training language models: formatting, filtering,
near-duplicate removal, mixing, packing and archive formats."""
