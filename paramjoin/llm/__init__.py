"""Operators that clean, measure, mix and encode text corpora for language-model training."""
