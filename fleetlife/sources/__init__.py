"""Readers and writers: landing tables, raw text, uploads and stores."""
