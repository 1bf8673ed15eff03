"""DataFrame -> DataFrame operators over delivered rows, the silver panel and the gold tables."""
