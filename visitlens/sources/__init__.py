"""Readers and writers of session tables, exports, feature files and models."""
