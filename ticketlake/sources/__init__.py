"""Readers and writers: table folders, the receipt topic, upload folders."""
