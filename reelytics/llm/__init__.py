"""Operators that prepare text for language-model training, and the pipeline's parts.

Every operator takes DataFrames and returns DataFrames (or columns), keeps to
the columns it names, and leaves the caller's session settings alone.
"""
