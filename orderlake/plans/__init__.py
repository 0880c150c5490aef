"""Jobs: each reads the extracts from a folder and returns the DataFrame of one query."""
