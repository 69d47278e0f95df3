"""Jobs that inspect uploads and raw tables before cleaning."""
