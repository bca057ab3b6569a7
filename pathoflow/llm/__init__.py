"""Text corpus preparation for language-model training, as Spark jobs.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the landed tables.
"""
