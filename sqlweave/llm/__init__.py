"""Operations that turn a raw text corpus into training data.

Each module holds one operation over plain DataFrames; ``queries`` applies them
to a folder of tables. Nothing else in the library imports this package.
"""
