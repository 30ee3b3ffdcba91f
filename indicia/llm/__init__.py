"""Preparation of text corpora for language-model training: filtering, near-duplicate removal,
decontamination, mixing, token packing, chat formatting, secret scans and sharding."""
