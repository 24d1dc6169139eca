"""Preparing a text corpus for language-model training: cleaning, de-duplication, mixing, packing.

Every operator takes and returns DataFrames and names its columns through
arguments.  ``queries`` applies them to a folder of tables.
"""
