"""Dataset declarations, raw-drop readers, landed tables and stored-table reads and writes."""
