"""Text corpus preprocessing for language model training.

Nothing else in spokelake imports this package. ``jobs`` applies each operator to the corpus tables.
"""
