"""Jobs that process a site's posts and tags.

Functions that take ``(spark, data_dir)`` read their input tables from that directory, which is
either a warehouse or a staging area with one ``<name>.parquet`` per table.
"""
