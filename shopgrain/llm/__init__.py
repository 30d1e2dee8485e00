"""Building blocks for language-model training data: cleaning, de-duplication, scoring, mixing.

Every operator is a function over Spark DataFrames. Nothing outside this package imports it.
"""
