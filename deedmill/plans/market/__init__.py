"""Price, ownership and mortgage analytics on the deed register."""
