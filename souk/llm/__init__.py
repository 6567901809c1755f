"""Jobs that prepare text, chat and embedding tables for training language models.

Each module holds one operator with its own interface, and the query that runs
it over a folder of tables.  Nothing outside this package imports it.
"""
