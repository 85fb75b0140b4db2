"""Operators for preparing language-model training data; each module states one job and its rules."""
