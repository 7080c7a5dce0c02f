"""Preparing text for language-model training: deduplication, filtering, labelling and tokenising.

Each module holds one operator over DataFrames of texts; :mod:`ledgerlake.llm.jobs`
applies them to whole tables.  Work inside a task runs on Arrow batches with
numpy; Spark partitions, shuffles and recovers it.
"""
