"""Text preprocessing for LLM training: filtering, deduplication, formatting and encoding.

Document operators read the doc_id and text columns and ignore all others, regardless of name.
Null text is treated as empty. Each operator documents how it handles null and duplicate IDs,
and returns no rows for empty input. Nothing else in watchmill depends on this package.
"""
