"""Operators that turn a crawled or collected corpus into training data for language models.

Every operator takes DataFrames and returns DataFrames; ``viewpulse.llm.queries`` applies them with
production parameters to the tables of a data root.
"""
