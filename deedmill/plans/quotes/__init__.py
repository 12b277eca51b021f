"""The nightly date and quotation messages."""
