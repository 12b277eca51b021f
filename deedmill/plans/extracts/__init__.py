"""Parse text, tables and typed fields from PDF extracts."""
