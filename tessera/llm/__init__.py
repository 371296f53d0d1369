"""Operators for preparing language-model training data: deduplication, quality and language
filters, host reputation, token counts, source mixing, sequence packing and vector search."""
