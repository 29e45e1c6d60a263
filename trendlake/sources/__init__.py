"""Sources: the stored tables and the landing files."""
