"""Built-in queries over a lake or a directory of extracts (see `Dataset`), each a function of ``(spark, data_dir)``.

Queries are thin wrappers that pass tables to the library. A query that writes tables does so in a new lake in the
cluster's shared directory and returns what it reads back. If a query can be expressed in SQL, its reference SQL is in a
``.sql`` file of the same name in its package.
"""
