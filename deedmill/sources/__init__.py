"""Sources and sinks for tables, directories, manifests, downloads and PDF bytes."""
