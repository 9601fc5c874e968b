"""Operations on text corpora for training language models.

Each module holds one operator with its own general interface, and a job
``f(spark, data_dir)`` that applies it to a whole table of ``data_dir``.
"""
