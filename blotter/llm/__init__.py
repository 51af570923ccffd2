"""Operators over text corpora and embeddings: duplicate removal, language and
toxicity scores, token storage and counts, nearest neighbours."""
