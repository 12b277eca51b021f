"""Translate stored records, maintain the glossary and monitor the translation service."""
