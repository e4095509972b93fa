"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Unless documented otherwise, operators take a
DataFrame with an integer ``doc_id`` and a ``text`` column. Null text is treated as empty.
"""
