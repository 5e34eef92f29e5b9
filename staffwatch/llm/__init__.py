"""Training-data operators: find, judge, score, clean, mix and place documents at scale.

Each module holds one operator with its own general interface; ``jobs`` applies them to the
stored ``documents``, ``pages`` and ``embeddings`` tables.
"""
