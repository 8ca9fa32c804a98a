"""Text preprocessing for language-model training: filtering, deduplication, decontamination and tokenisation.

Nothing else in the library imports this subpackage. Its README describes the operators and their costs.
"""
