"""Generic DataFrame operators.  They take column names and know no clinical codes."""
