"""Jobs: operators composed over a folder of tables or a warehouse root."""
