"""Operators that clean and describe text corpora for language-model training."""
