"""Building training corpora: deduplication, filters, token counts, mixing, packing and web archives.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out) and a ``*_query(spark, tables_dir)`` function that applies it
to the tables of a folder with production settings.
"""
