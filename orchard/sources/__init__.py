"""Readers and parsers: raw tables, delimited text and line dumps to typed DataFrames.

Parsers take a DataFrame of lines rather than a path, so one definition serves both a
batch read and a streaming read of the same files.
"""
