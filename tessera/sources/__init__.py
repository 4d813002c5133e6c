"""Readers and writers: cell tables, text and key/value lines, SequenceFiles, stored tables."""
