"""Operators for preparing language-model training data from text documents."""
