"""Table readers, mail-store folder scans and model storage."""
