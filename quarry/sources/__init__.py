"""Readers and writers: text lines, delimited files, concatenated JSON documents."""
