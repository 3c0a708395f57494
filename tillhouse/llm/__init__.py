"""Operators that prepare a text corpus for training language models.

Documents are rows with `doc_id` and `text`. Unless noted otherwise, each operator reads only its
documented columns, so extra columns cannot cause name collisions, and treats every row as a
separate document, even if its ID is null or duplicated.
"""
