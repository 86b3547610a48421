"""Text preprocessing for language model training: filtering, deduplication, decontamination, scoring and mixing.

Every operator takes a DataFrame and the names of its input columns. Unless documented otherwise:

* Output has one row per input row, with result columns after the input columns. Empty input produces empty output.
* A result column replaces an input column of the same name. All other columns pass through, regardless of name.
* Null text is treated as empty. Documents are processed whole, so task memory scales with the longest document.
* Each row is a separate document. IDs may be null or non-unique, and duplicate rows count as additional copies.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its in-flight tasks.
"""
