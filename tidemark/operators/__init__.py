"""DataFrame operators: newest-row versions, table comparison, sketches."""
