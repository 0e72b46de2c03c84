"""Readers and writers for the formats the jobs exchange.

* Parquet tables of a data folder (``tables``);
* plain text files as numbered lines (``text``);
* multi-line revision dumps, as files or as a table of lines (``dump``);
* rank state and final ranks as tab-keyed text (``rank_state``);
* word counts as ``(word,count)`` lines (``word_counts``).
"""
