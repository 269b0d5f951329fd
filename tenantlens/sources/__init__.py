"""Reading the exports and writing the stored tables and views."""
