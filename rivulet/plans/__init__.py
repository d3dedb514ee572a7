"""End-to-end jobs over the order, store, greeting, word and alphabet logs."""
