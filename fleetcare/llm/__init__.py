"""Preparation of language-model training data: licence and language scans, web archives, URL and
page filters, deduplication, decontamination, packing and vector search over whole tables."""
