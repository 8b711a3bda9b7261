"""Reading and writing the layer tables, and loading landed CSV files."""
