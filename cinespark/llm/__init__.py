"""Jobs that prepare text collections for language-model training.

Each operator is a module of its own and takes any DataFrame with an id and a
text column; ``queries`` applies them to the ``documents`` table.
"""
