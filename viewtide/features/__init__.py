"""The labelled feature table, the text corpus and their audit reports."""
