"""Text corpus preparation for language model training: scoring, deduplication and packing.

Nothing else in the library imports this package. ``queries`` applies each operator to the corpus
tables; the operators themselves take DataFrames or columns from any source.
"""

from tillwatch.workers import register_pickle_by_value

register_pickle_by_value(__name__)
