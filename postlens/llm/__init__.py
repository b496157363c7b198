"""Preparation of language-model training data: de-duplication, classification,
personal data, packing, archives, tokens, chat text and vector search.

Nothing else in the library imports this subpackage."""
