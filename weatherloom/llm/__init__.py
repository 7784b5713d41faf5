"""Operators that turn crawled pages, documents and chats into training data.

Each module holds one operator with a general interface; ``jobs`` applies them
to the tables of a folder.  Nothing outside this package imports it.
"""
