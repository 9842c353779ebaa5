"""Text-corpus operators for preparing language-model training data.

Each module holds one operator; ``jobs`` applies them to a folder of tables.
Computed columns replace input columns of the same name.
"""
