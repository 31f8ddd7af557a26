"""Training-data operators: clean, deduplicate, classify, mix, shard and tokenize a text corpus.

Each module holds one operator over DataFrames of documents (or web pages). ``queries``
applies them to a folder of tables. Nothing outside this package imports it.
"""
