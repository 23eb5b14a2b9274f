"""Source feed readers and storage for the tables that jobs read and write."""
