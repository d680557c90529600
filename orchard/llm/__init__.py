"""Preparing text corpora for training language models: archives, filters, copies, packing."""
