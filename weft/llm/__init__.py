"""Operators that prepare text, vectors, links and chats for training language models.

Every operator takes DataFrames and returns DataFrames. ``weft.llm.queries`` applies them to a
folder of tables.
"""
