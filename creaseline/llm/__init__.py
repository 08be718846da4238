"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Each one documents how
it handles nulls, duplicate rows, empty input and output column name collisions. Texts are always
processed whole, so a task's memory usage is proportional to its longest text.
"""
