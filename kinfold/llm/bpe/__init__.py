"""Byte-level BPE: pre-tokenization, merging, and a lexicon of precomputed word encodings."""
