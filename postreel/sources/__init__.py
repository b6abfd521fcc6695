"""Readers and writers: archive tables, JSONL exports, URL lists, the media
store, and the live archive search source."""
