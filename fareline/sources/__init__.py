"""Reading landing files and tables, and writing the layers."""
