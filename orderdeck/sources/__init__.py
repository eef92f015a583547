"""Reading and writing the operational tables and change logs."""
