"""Operators that prepare web text for language-model training.

Each module holds one operator over plain DataFrames; ``linkpulse.llm.jobs``
runs them over a folder of tables with production parameters.
"""
