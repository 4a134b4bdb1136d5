"""Text preprocessing for LLM training: filtering, deduplication, scrubbing and encoding.

Operators take documents as a DataFrame with a ``text`` column, plus an integer ``doc_id`` where
documents are compared. Unless documented otherwise, an operator returns every input row, including
duplicates and null ids, with its output columns added. Output columns overwrite input columns of
the same name, and all other columns pass through. Empty input produces empty output.
"""
