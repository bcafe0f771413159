"""Text preparation for language-model training: filtering, de-duplication,
mixing, sharding, formatting, tokenisation and exact vector search.

Each module holds one operator as a function from DataFrame to DataFrame, and a
job function of ``(spark, data_dir)`` that applies it to a whole table.
"""
