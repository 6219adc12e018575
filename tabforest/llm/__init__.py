"""Operators that prepare documents for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame:
``leaks`` (benchmark decontamination), ``quality``, ``languages``,
``packing``, ``toxicity``, ``archive`` (WARC), ``topk``, ``private`` (personal
data), ``repeats`` (substring deduplication) and ``jaccard`` (near-duplicate
join).  ``queries`` applies them to tables stored in a folder.
"""
