"""Operators that turn raw web documents into training data for language models.

Every operator takes and returns DataFrames, treats a null text as an empty one
and works on whole texts. Text work runs in Arrow batches with numpy; grouping,
counting and joining are Spark's. ``queries`` holds ready-made runs over a
folder of tables.
"""
