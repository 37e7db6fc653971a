"""Writers for versioned tables, monthly workbooks and audit text files."""
