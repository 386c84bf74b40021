"""Training-data operators: tokens, near and exact copies, secrets, languages, packing.

Each module holds one operator with its own interface;
:mod:`railspark.llm.jobs` applies them to whole tables.
"""
