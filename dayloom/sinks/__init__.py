"""Writers for catalog tables, single files, text and CSV shards, and the JSON event log."""
