"""Operators for preparing language-model training data at corpus scale.

Every operator takes and returns DataFrames and keeps its work distributed;
see each module's docstring for its method and its rules for odd input.
"""
