"""Preparation of training text: scoring, filtering, de-duplication, mixing, scanning and encoding.

Each module holds one operator with its own general interface, and one job
function taking ``(spark, data_dir)`` that applies it to a whole table.
"""
